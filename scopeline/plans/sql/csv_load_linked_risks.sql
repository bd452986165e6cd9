WITH declared(dataset, col, kind, required) AS (VALUES
    ('risk_matrix', 'risk_id', 'bigint', true), ('risk_matrix', 'ticker', 'text', false),
    ('risk_matrix', 'reporting_year', 'int', true), ('risk_matrix', 'stage', 'text', true),
    ('risk_matrix', 'risk_type', 'text', true), ('risk_matrix', 'likelihood', 'int', false),
    ('risk_matrix', 'impact', 'int', false), ('risk_matrix', 'residual_score', 'int', false),
    ('risk_matrix', 'narrative', 'text', false),
    ('opportunity', 'opp_id', 'bigint', true), ('opportunity', 'ticker', 'text', false),
    ('opportunity', 'risk_id', 'bigint', false), ('opportunity', 'opp_name', 'text', true),
    ('opportunity', 'impact_class', 'text', false), ('opportunity', 'quantified_value_usd_m', 'double', false),
    ('opportunity', 'quantified_pct_reduction', 'double', false), ('opportunity', 'framework_alignment', 'text', false),
    ('opportunity', 'recommended_action', 'text', false), ('opportunity', 'owner_function', 'text', false)
),
delivered_lines AS (FROM linked_csv_line),
-- include: line_fields
-- include: screened_alone
loaded AS (
    SELECT dataset, v, try_cast(v[if(dataset = 'opportunity', 'opp_id', 'risk_id')] AS BIGINT) AS id
    FROM screened_alone WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, id ORDER BY file_id, line_no) = 1
),
risks AS (SELECT id AS risk_id, v AS r FROM loaded WHERE dataset = 'risk_matrix'),
opportunities AS (
    SELECT id AS opp_id, try_cast(v['risk_id'] AS BIGINT) AS risk_id, v AS o FROM loaded WHERE dataset = 'opportunity'
)
SELECT risk_id,
       CASE WHEN opp_id IS NULL THEN 'no_opportunity' WHEN risk_id IS NULL THEN 'no_risk'
            WHEN r IS NULL THEN 'unknown_risk' ELSE 'paired' END AS link,
       r['ticker'] AS ticker, try_cast(r['reporting_year'] AS INTEGER) AS reporting_year, r['stage'] AS stage,
       r['risk_type'] AS risk_type, try_cast(r['likelihood'] AS INTEGER) AS likelihood,
       try_cast(r['impact'] AS INTEGER) AS impact, likelihood::BIGINT * impact AS inherent_score,
       try_cast(r['residual_score'] AS INTEGER) AS residual_score, r['narrative'] AS narrative,
       opp_id, o['ticker'] AS opp_ticker, o['opp_name'] AS opp_name, o['impact_class'] AS impact_class,
       try_cast(o['quantified_value_usd_m'] AS DOUBLE) AS quantified_value_usd_m,
       try_cast(o['quantified_pct_reduction'] AS DOUBLE) AS quantified_pct_reduction,
       o['framework_alignment'] AS framework_alignment, o['recommended_action'] AS recommended_action,
       o['owner_function'] AS owner_function
FROM risks FULL JOIN opportunities USING (risk_id)

-- The first of each table's required columns is its key.
WITH counts(table_name, rows_checked, repeats, required, filled) AS (
    SELECT 'company', count(*), count(ticker) - count(DISTINCT ticker),
           ['ticker', 'name'],
           [count(ticker), count(name)]
    FROM company
    UNION ALL
    SELECT 'pillar_score', count(*), count(score_id) - count(DISTINCT score_id),
           ['score_id', 'reporting_year'],
           [count(score_id), count(reporting_year)]
    FROM pillar_score
    UNION ALL
    SELECT 'scope_emissions', count(*), count(em_id) - count(DISTINCT em_id),
           ['em_id', 'reporting_year', 'scope', 'co2e_mt_million'],
           [count(em_id), count(reporting_year), count(scope), count(co2e_mt_million)]
    FROM scope_emissions
    UNION ALL
    SELECT 'supplier_audit', count(*), count(audit_id) - count(DISTINCT audit_id),
           ['audit_id', 'reporting_year'],
           [count(audit_id), count(reporting_year)]
    FROM supplier_audit
    UNION ALL
    SELECT 'risk_matrix', count(*), count(risk_id) - count(DISTINCT risk_id),
           ['risk_id', 'reporting_year', 'stage', 'risk_type'],
           [count(risk_id), count(reporting_year), count(stage), count(risk_type)]
    FROM risk_matrix
    UNION ALL
    SELECT 'opportunity', count(*), count(opp_id) - count(DISTINCT opp_id),
           ['opp_id', 'opp_name'],
           [count(opp_id), count(opp_name)]
    FROM opportunity
    UNION ALL
    SELECT 'sasb_weights', count(*), count(pillar) - count(DISTINCT pillar),
           ['pillar', 'weight'],
           [count(pillar), count(weight)]
    FROM sasb_weights
)
SELECT table_name, 'unique' AS rule, required[1] AS column_name, rows_checked, repeats AS violations FROM counts
UNION ALL
SELECT table_name, 'not_null', unnest(required), rows_checked, rows_checked - unnest(filled) FROM counts

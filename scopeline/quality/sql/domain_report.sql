WITH checks AS (
    SELECT 'company' AS table_name, MAP {
        'sbti_validated': sbti_validated IN (0, 1), 'public_listed': public_listed IN (0, 1)
    } AS holds FROM company
    UNION ALL SELECT 'pillar_score', MAP {
        'pillar_e': pillar_e BETWEEN 0 AND 100, 'pillar_s': pillar_s BETWEEN 0 AND 100,
        'pillar_g': pillar_g BETWEEN 0 AND 100,
        'assurance': assurance IN ('Third-party', 'Management estimate', 'Synthesized')
    } FROM pillar_score
    UNION ALL SELECT 'scope_emissions', MAP {'third_party_verified': third_party_verified IN (0, 1)} FROM scope_emissions
    UNION ALL SELECT 'supplier_audit', MAP {'pass_rate_pct': pass_rate_pct BETWEEN 0 AND 100} FROM supplier_audit
    UNION ALL SELECT 'risk_matrix', MAP {
        'likelihood': likelihood BETWEEN 1 AND 5, 'impact': impact BETWEEN 1 AND 5,
        'risk_type': risk_type IN ('env', 'carbon', 'social', 'gov', 'op')
    } FROM risk_matrix
    UNION ALL SELECT 'opportunity', MAP {
        'impact_class': impact_class IN ('High', 'Medium', 'Low'),
        'framework_alignment': framework_alignment IN ('TCFD', 'SASB', 'SBTi')
    } FROM opportunity
),
checked AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES ('company', ['sbti_validated', 'public_listed']),
                 ('pillar_score', ['pillar_e', 'pillar_s', 'pillar_g', 'assurance']),
                 ('scope_emissions', ['third_party_verified']),
                 ('supplier_audit', ['pass_rate_pct']),
                 ('risk_matrix', ['likelihood', 'impact', 'risk_type']),
                 ('opportunity', ['impact_class', 'framework_alignment'])) t(table_name, names)
)
SELECT table_name, column_name, count(holds) AS rows_checked, count(holds) - count(holds[column_name]) AS null_values,
       count(*) FILTER (WHERE NOT holds[column_name]) AS violations
FROM checked LEFT JOIN checks USING (table_name) GROUP BY table_name, column_name

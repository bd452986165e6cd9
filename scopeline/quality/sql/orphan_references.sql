WITH children(table_name, row_id, ticker) AS (
    SELECT 'pillar_score', score_id, ticker FROM pillar_score
    UNION ALL SELECT 'scope_emissions', em_id, ticker FROM scope_emissions
    UNION ALL SELECT 'supplier_audit', audit_id, ticker FROM supplier_audit
    UNION ALL SELECT 'risk_matrix', risk_id, ticker FROM risk_matrix
    UNION ALL SELECT 'opportunity', opp_id, ticker FROM opportunity
)
SELECT table_name, 'ticker' AS link_column, row_id, ticker AS missing_value
FROM children ANTI JOIN company USING (ticker) WHERE ticker IS NOT NULL
UNION ALL
SELECT 'opportunity', 'risk_id', opp_id, risk_id::VARCHAR
FROM opportunity ANTI JOIN risk_matrix USING (risk_id) WHERE risk_id IS NOT NULL

WITH facts(table_name, ticker, reporting_year, scope, stage, risk_type, id, version) AS (
    SELECT 'pillar_score', ticker, reporting_year, NULL, NULL, NULL, score_id,
           dense_rank() OVER (ORDER BY pillar_e, pillar_s, pillar_g, composite, source, assurance)
    FROM pillar_score
    UNION ALL
    SELECT 'supplier_audit', ticker, reporting_year, NULL, NULL, NULL, audit_id,
           dense_rank() OVER (ORDER BY pass_rate_pct, suppliers_total, suppliers_flagged_high_risk, suppliers_remediated)
    FROM supplier_audit
    UNION ALL
    SELECT 'scope_emissions', ticker, reporting_year, scope, NULL, NULL, em_id,
           dense_rank() OVER (ORDER BY co2e_mt_million, source_disclosure, third_party_verified)
    FROM scope_emissions
    UNION ALL
    SELECT 'risk_matrix', ticker, reporting_year, NULL, stage, risk_type, risk_id,
           dense_rank() OVER (ORDER BY likelihood, impact, residual_score, narrative)
    FROM risk_matrix
)
SELECT * EXCLUDE (id, version), count(*) AS row_count, count(DISTINCT version) AS versions,
       min(id) AS first_id, max(id) AS last_id
FROM facts GROUP BY ALL HAVING count(*) > 1

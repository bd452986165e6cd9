WITH
-- include: screened_records
sides(table_name, reporting_year, content, is_stored) AS (
    SELECT 'pillar_score', reporting_year, dense_rank() OVER (
               ORDER BY ticker, pillar_e, pillar_s, pillar_g, composite, source, assurance), score_id IS NOT NULL
    FROM (FROM pillar_score UNION ALL BY NAME FROM new_scores)
    UNION ALL
    SELECT 'scope_emissions', reporting_year, dense_rank() OVER (
               ORDER BY ticker, scope, co2e_mt_million, source_disclosure, third_party_verified), em_id IS NOT NULL
    FROM (FROM scope_emissions UNION ALL BY NAME FROM new_emissions)
    UNION ALL
    SELECT 'supplier_audit', reporting_year, dense_rank() OVER (
               ORDER BY ticker, pass_rate_pct, suppliers_total, suppliers_flagged_high_risk, suppliers_remediated),
           audit_id IS NOT NULL
    FROM (FROM supplier_audit UNION ALL BY NAME FROM new_audits)
),
counted AS (
    SELECT table_name, reporting_year, content,
           count(*) FILTER (WHERE is_stored) AS old_rows, count(*) FILTER (WHERE NOT is_stored) AS new_rows
    FROM sides WHERE table_name IN (SELECT dataset FROM csv_line) GROUP BY ALL
)
SELECT table_name, reporting_year, sum(least(old_rows, new_rows))::BIGINT AS unchanged,
       sum(greatest(old_rows - new_rows, 0))::BIGINT AS removed, sum(greatest(new_rows - old_rows, 0))::BIGINT AS added
FROM counted GROUP BY ALL

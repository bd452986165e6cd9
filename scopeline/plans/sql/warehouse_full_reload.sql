WITH
-- include: screened_records
stored(table_name, size, min_year, max_year) AS (
    SELECT 'company', count(*), NULL, NULL FROM company
    UNION ALL SELECT 'pillar_score', count(*), min(reporting_year), max(reporting_year) FROM pillar_score
    UNION ALL SELECT 'scope_emissions', count(*), min(reporting_year), max(reporting_year) FROM scope_emissions
    UNION ALL SELECT 'supplier_audit', count(*), min(reporting_year), max(reporting_year) FROM supplier_audit
    UNION ALL SELECT 'risk_matrix', count(*), min(reporting_year), max(reporting_year) FROM risk_matrix
    UNION ALL SELECT 'opportunity', count(*), NULL, NULL FROM opportunity
    UNION ALL SELECT 'sasb_weights', count(*), NULL, NULL FROM sasb_weights
),
loaded(table_name, size, min_year, max_year) AS (
    SELECT dataset, count(*), min(v['reporting_year']::INTEGER), max(v['reporting_year']::INTEGER)
    FROM screened WHERE reason IS NULL GROUP BY ALL
)
SELECT table_name, if(delivered, 'replaced', 'skipped') AS status, s.size AS rows_before,
       coalesce(l.size, 0) AS rows_loaded, if(delivered, rows_loaded, s.size) AS rows_after,
       if(delivered, l.min_year, s.min_year) AS min_year, if(delivered, l.max_year, s.max_year) AS max_year
FROM (SELECT *, table_name IN (SELECT dataset FROM csv_line) AS delivered FROM stored) s
LEFT JOIN loaded l USING (table_name)

WITH
-- include: screened_records
companies AS (FROM new_company),
emissions AS (FROM new_emissions),
scores AS (FROM new_scores),
audits AS (FROM new_audits),
-- include: master_rows
loads AS (
    SELECT step_no, 'load_' || name AS step,
           if(name IN (SELECT dataset FROM csv_line), 'ok', 'skipped') AS status,
           (SELECT count(*) FROM screened WHERE dataset = name AND reason IS NULL) AS row_count
    FROM (VALUES (1, 'company'), (2, 'pillar_score'), (3, 'scope_emissions'), (4, 'supplier_audit')) t(step_no, name)
),
steps AS (
    FROM loads
    UNION ALL SELECT 5, 'check_scope', if(count(*) = 0, 'ok', 'failed'), count(*)
              FROM emissions WHERE scope NOT BETWEEN 1 AND 3
    UNION ALL SELECT 6, 'check_year', if(count(*) = 0, 'ok', 'failed'), count(*)
              FROM emissions WHERE reporting_year NOT BETWEEN 2015 AND 2030
    UNION ALL SELECT 7, 'export', 'ok', count(*) FROM master
    UNION ALL SELECT 8, 'summary', 'ok', count(*)
              FROM (SELECT DISTINCT ticker FROM emissions QUALIFY reporting_year = max(reporting_year) OVER ())
)
SELECT step_no, step, if(stopped, 'not_run', status) AS status, if(stopped, NULL, row_count) AS row_count
FROM (SELECT *, step_no > min(step_no) FILTER (WHERE status = 'failed') OVER () AS stopped FROM steps)

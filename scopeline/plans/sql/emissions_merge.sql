WITH
-- include: screened_records
sides AS (
    SELECT ticker, reporting_year, scope, co2e_mt_million, false AS delivered FROM scope_emissions
    UNION ALL
    SELECT ticker, reporting_year, scope, co2e_mt_million, true FROM valid_emissions WHERE ticker IS NOT NULL
),
merged AS (
    SELECT *, CASE WHEN NOT bool_or(delivered) OVER w THEN 'kept'
                   WHEN bool_and(delivered) OVER w THEN 'inserted' ELSE 'replaced' END AS action
    FROM sides WINDOW w AS (PARTITION BY ticker, reporting_year, scope)
)
SELECT ticker, reporting_year, scope, count(*) AS row_count, sum(co2e_mt_million) AS co2e_mt_million, action
FROM merged WHERE delivered OR action = 'kept' GROUP BY ALL

WITH facts AS (
    SELECT 'scope_emissions' AS table_name, ticker, reporting_year, scope FROM scope_emissions
    UNION ALL SELECT 'pillar_score', ticker, reporting_year, NULL FROM pillar_score
    UNION ALL SELECT 'supplier_audit', ticker, reporting_year, NULL FROM supplier_audit
),
outcomes AS (
    SELECT *, CASE WHEN ticker IS NULL THEN 'no_ticker'
                   WHEN ticker NOT IN (SELECT ticker FROM company) THEN 'no_company'
                   WHEN scope NOT BETWEEN 1 AND 3 THEN 'other_scope'
                   WHEN NOT EXISTS (FROM scope_emissions e WHERE e.ticker = f.ticker AND e.reporting_year = f.reporting_year)
                       THEN 'no_emissions_year'
                   ELSE 'used' END AS outcome
    FROM facts f
)
SELECT table_name, reporting_year, outcome, count(*) AS row_count, count(DISTINCT ticker) AS tickers
FROM outcomes GROUP BY ALL

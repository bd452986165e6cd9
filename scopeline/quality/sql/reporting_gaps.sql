WITH due AS (
    SELECT *, unnest([1, 2, 3]) AS scope
    FROM (SELECT ticker, (SELECT max(reporting_year) FROM scope_emissions) - unnest([0, 1, 2, 3, 4]) AS reporting_year
          FROM company)
),
reported AS (SELECT DISTINCT ticker, reporting_year, scope FROM scope_emissions)
SELECT ticker, reporting_year, scope,
       (SELECT max(r.reporting_year) FROM reported r
        WHERE r.ticker = due.ticker AND r.scope = due.scope AND r.reporting_year < due.reporting_year) AS last_reported_year
FROM due ANTI JOIN reported USING (ticker, reporting_year, scope)
WHERE reporting_year IS NOT NULL

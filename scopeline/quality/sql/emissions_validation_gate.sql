WITH counts AS (
    SELECT count(*) AS rows_checked, count(*) FILTER (WHERE scope NOT BETWEEN 1 AND 3) AS scopes,
           count(*) FILTER (WHERE reporting_year NOT BETWEEN 2015 AND 2030) AS years
    FROM scope_emissions
)
SELECT 'scope' AS rule, rows_checked, scopes AS violations, scopes > 0 AS blocks FROM counts
UNION ALL
SELECT 'year', rows_checked, years, scopes = 0 AND years > 0 FROM counts

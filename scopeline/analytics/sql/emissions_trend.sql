WITH
-- include: yearly_series
bases AS (SELECT ticker, scope, min(reporting_year) AS base_year, arg_min(co2e, reporting_year) AS base FROM series GROUP BY ALL)
SELECT s.ticker, s.scope, s.reporting_year, s.co2e, p.co2e AS prior_co2e,
       (s.co2e - p.co2e) / nullif(p.co2e, 0) * 100 AS change_pct,
       base_year, (s.co2e - base) / nullif(base, 0) * 100 AS base_change_pct
FROM series s
JOIN bases USING (ticker, scope)
LEFT JOIN series p ON p.ticker = s.ticker AND p.scope = s.scope AND p.reporting_year = s.reporting_year - 1

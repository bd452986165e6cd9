WITH
-- include: screened_records
latest AS (FROM valid_emissions QUALIFY reporting_year = max(reporting_year) OVER ())
SELECT ticker, reporting_year, count(*) AS emission_rows,
       round(sum(if(scope = 3, co2e_mt_million, 0)) * 100 / nullif(sum(co2e_mt_million), 0), 1) AS pct_scope3
FROM latest GROUP BY ALL

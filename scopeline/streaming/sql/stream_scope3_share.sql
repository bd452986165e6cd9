SELECT ticker, reporting_year, count(*) AS row_count, sum(if(scope = 3, co2e_mt_million, 0)) AS scope3,
       sum(co2e_mt_million) AS total, scope3 / nullif(total, 0) * 100 AS scope3_pct
FROM scope_emissions WHERE scope BETWEEN 1 AND 3 AND reporting_year BETWEEN 2015 AND 2030
GROUP BY ticker, reporting_year

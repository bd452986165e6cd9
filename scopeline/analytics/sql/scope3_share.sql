SELECT ticker, reporting_year, sum(if(scope = 3, co2e_mt_million, 0)) AS scope3, sum(co2e_mt_million) AS total,
       scope3 / nullif(total, 0) * 100 AS scope3_pct
FROM scope_emissions GROUP BY ticker, reporting_year

SELECT reporting_year, count(DISTINCT ticker) AS companies, sum(if(scope = 3, co2e_mt_million, 0)) AS scope3,
       sum(co2e_mt_million) AS total, scope3 / nullif(total, 0) * 100 AS scope3_pct,
       format('{:,.2f}', if(round(total, 2) = 0, 0, round(total, 2))) AS total_text
FROM scope_emissions GROUP BY reporting_year

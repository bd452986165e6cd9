SELECT CASE grouping(hq_state, naics_code) WHEN 0 THEN 'industry' WHEN 1 THEN 'state' ELSE 'year' END AS level,
       reporting_year, hq_state, naics_code, count(DISTINCT ticker) AS companies,
       sum(if(scope = 1, co2e_mt_million, 0)) AS scope1, sum(if(scope = 2, co2e_mt_million, 0)) AS scope2,
       sum(if(scope = 3, co2e_mt_million, 0)) AS scope3, sum(co2e_mt_million) AS total,
       sum(if(third_party_verified = 1, co2e_mt_million, 0)) / nullif(total, 0) * 100 AS verified_pct
FROM scope_emissions JOIN company USING (ticker)
WHERE scope BETWEEN 1 AND 3 AND reporting_year BETWEEN 2015 AND 2030
GROUP BY reporting_year, ROLLUP (hq_state, naics_code)

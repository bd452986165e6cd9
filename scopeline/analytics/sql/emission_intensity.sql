WITH totals AS (
    SELECT ticker, sum(co2e_mt_million) AS total_co2e
    FROM scope_emissions
    WHERE scope BETWEEN 1 AND 3 AND reporting_year = (SELECT max(reporting_year) FROM scope_emissions)
    GROUP BY ticker HAVING count(DISTINCT scope) = 3
)
SELECT ticker, naics_code, total_co2e,
       if(revenue_usd_bn > 0, total_co2e * 1000 / revenue_usd_bn, NULL) AS tonnes_per_usd_m,
       if(employees > 0, total_co2e * 1000000 / employees, NULL) AS tonnes_per_employee,
       median(tonnes_per_usd_m) OVER (PARTITION BY naics_code) AS industry_median
FROM totals JOIN company USING (ticker)

WITH RECURSIVE
intensities AS (
    SELECT naics_code, scope, sum(co2e_mt_million) * 1000 / revenue_usd_bn AS x
    FROM scope_emissions JOIN company USING (ticker)
    WHERE scope BETWEEN 1 AND 3 AND revenue_usd_bn > 0 AND reporting_year = (SELECT max(reporting_year) FROM scope_emissions)
    GROUP BY ticker, naics_code, scope, revenue_usd_bn
),
passes AS (
    SELECT naics_code, scope, count(*) AS companies, 0 AS rounds, list(x) AS xs FROM intensities GROUP BY 1, 2
    UNION ALL
    SELECT naics_code, scope, companies, rounds + 1, list_filter(xs, lambda x: abs(x - mean) <= reach)
    FROM (SELECT *, list_avg(xs) AS mean, 3.000000000003 * list_stddev_pop(xs) AS reach FROM passes)
    WHERE list_min(xs) < list_max(xs) AND greatest(list_max(xs) - mean, mean - list_min(xs)) > reach
)
SELECT naics_code, scope, companies, len(xs) AS kept, rounds, list_avg(xs) AS mean_intensity, list_max(xs) AS max_intensity
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY naics_code, scope)

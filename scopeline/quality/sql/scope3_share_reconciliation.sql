SELECT ticker, reporting_year,
       count(DISTINCT scope) FILTER (WHERE scope BETWEEN 1 AND 3) < 3 AS missing_scope,
       bool_or(scope NOT BETWEEN 1 AND 3) AS other_scope,
       count(*) > count(DISTINCT scope) AS repeated_scope,
       if(missing_scope, NULL, sum(co2e_mt_million) FILTER (WHERE scope = 3)
           / nullif(sum(co2e_mt_million) FILTER (WHERE scope BETWEEN 1 AND 3), 0) * 100) AS master_pct,
       sum(if(scope = 3, co2e_mt_million, 0)) / nullif(sum(co2e_mt_million), 0) * 100 AS view_pct,
       if(repeated_scope OR NOT bool_or(scope = 3), NULL, view_pct) AS breakdown_pct
FROM scope_emissions WHERE ticker IS NOT NULL
GROUP BY ticker, reporting_year
HAVING missing_scope OR other_scope OR repeated_scope

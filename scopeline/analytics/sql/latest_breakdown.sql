-- The latest year per ticker, without figures for tickers that repeat a scope.
breakdown AS (
    SELECT ticker, reporting_year, count(*) > count(DISTINCT scope) AS refused,
           if(refused, NULL, sum(co2e_mt_million) FILTER (WHERE scope = 1)) AS scope1,
           if(refused, NULL, sum(co2e_mt_million) FILTER (WHERE scope = 2)) AS scope2,
           if(refused, NULL, sum(co2e_mt_million) FILTER (WHERE scope = 3)) AS scope3,
           if(refused, NULL, sum(co2e_mt_million)) AS total,
           scope3 / nullif(total, 0) * 100 AS scope3_pct
    FROM scope_emissions
    WHERE reporting_year = (SELECT max(reporting_year) FROM scope_emissions)
    GROUP BY ticker, reporting_year
),

WITH tonnage AS (
    SELECT ticker, sum(co2e_mt_million) AS scope3
    FROM scope_emissions
    WHERE scope = 3 AND ticker IS NOT NULL AND reporting_year = (SELECT max(reporting_year) FROM scope_emissions)
    GROUP BY ticker HAVING scope3 > 0
)
SELECT *, row_number() OVER w AS position, scope3 / sum(scope3) OVER () * 100 AS share_pct,
       sum(scope3) OVER w / sum(scope3) OVER () * 100 AS cumulative_pct
FROM tonnage WINDOW w AS (ORDER BY scope3 DESC, ticker)

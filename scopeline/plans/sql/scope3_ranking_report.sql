WITH shares AS (
    SELECT ticker,
           round(sum(if(scope = 3, co2e_mt_million, 0)) * 100 / nullif(sum(co2e_mt_million), 0), 1) AS pct_scope3
    FROM (FROM scope_emissions QUALIFY reporting_year = max(reporting_year) OVER ())
    GROUP BY ticker
)
SELECT row_number() OVER (ORDER BY pct_scope3 DESC NULLS LAST, ticker NULLS LAST) AS position, ticker, pct_scope3,
       '  ' || ticker || repeat(' ', 6 - length(ticker)) || printf(' %5.1f%%', if(pct_scope3 = 0, 0, pct_scope3)) AS line
FROM shares

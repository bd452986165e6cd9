-- Emissions per ticker, scope and contract year.
series AS (
    SELECT ticker, scope, reporting_year, sum(co2e_mt_million) AS co2e
    FROM scope_emissions
    WHERE ticker IS NOT NULL AND scope BETWEEN 1 AND 3 AND reporting_year BETWEEN 2015 AND 2030
    GROUP BY ALL
),

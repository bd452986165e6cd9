WITH aged AS (SELECT *, max(reporting_year) OVER () - reporting_year AS age FROM scope_emissions),
journeys AS (
    SELECT ticker, scope, sum(co2e_mt_million) FILTER (WHERE age = 4) AS opening,
           sum(co2e_mt_million) FILTER (WHERE age = 0) AS closing
    FROM aged WHERE scope BETWEEN 1 AND 3 GROUP BY ALL
)
SELECT coalesce(sbti_validated = 1, false) AS validated, scope, count(*) AS companies,
       count(*) FILTER (WHERE closing < opening) AS reducers, sum(opening) AS start_co2e, sum(closing) AS end_co2e,
       (end_co2e - start_co2e) / nullif(start_co2e, 0) * 100 AS change_pct
FROM journeys JOIN company USING (ticker) WHERE opening + closing IS NOT NULL GROUP BY 1, 2

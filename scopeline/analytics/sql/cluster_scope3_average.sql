WITH
-- include: latest_breakdown
result AS (
    SELECT max(reporting_year) AS reporting_year, count(scope3_pct) AS companies,
           count(*) FILTER (WHERE refused) AS refused, avg(scope3_pct) AS avg_scope3_pct
    FROM breakdown
)
FROM result

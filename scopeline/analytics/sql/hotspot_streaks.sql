WITH hot AS (
    SELECT ticker, stage, risk_type, reporting_year, max(likelihood * impact) AS score
    FROM risk_matrix WHERE ticker IS NOT NULL AND likelihood * impact >= 18 GROUP BY ALL
),
starts AS (
    SELECT *, lag(reporting_year) OVER w IS DISTINCT FROM reporting_year - 1 AS is_start
    FROM hot WINDOW w AS (PARTITION BY ticker, stage, risk_type ORDER BY reporting_year)
),
runs AS (
    SELECT *, max(reporting_year) FILTER (WHERE is_start) OVER w AS first_year
    FROM starts WINDOW w AS (PARTITION BY ticker, stage, risk_type ORDER BY reporting_year)
)
SELECT ticker, stage, risk_type, first_year, max(reporting_year) AS last_year, count(*)::INTEGER AS years,
       max(score) AS peak_score, max(reporting_year) = (SELECT max(reporting_year) FROM risk_matrix) AS still_open
FROM runs GROUP BY 1, 2, 3, 4

WITH kinds AS (
    SELECT ticker, reporting_year, stage, risk_type, max(likelihood * impact) AS score
    FROM risk_matrix WHERE ticker IS NOT NULL AND likelihood * impact >= 18 GROUP BY ALL
)
SELECT ticker, reporting_year, stage, count(*) AS type_count, string_agg(risk_type, ',' ORDER BY risk_type) AS risk_types,
       sum(score)::BIGINT AS combined_score
FROM kinds GROUP BY ALL HAVING count(*) >= 3

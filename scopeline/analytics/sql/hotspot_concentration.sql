WITH cells AS (
    SELECT reporting_year, 'inherent' AS measure, stage, risk_type, sum(likelihood * impact)::BIGINT AS score
    FROM risk_matrix GROUP BY ALL
    UNION ALL
    SELECT reporting_year, 'residual', stage, risk_type, sum(residual_score)::BIGINT FROM risk_matrix GROUP BY ALL
)
SELECT reporting_year, measure, (row_number() OVER ranked)::INTEGER AS position, stage, risk_type, score,
       score / nullif(sum(score) OVER board, 0) * 100 AS share_pct,
       sum(score) OVER ranked / nullif(sum(score) OVER board, 0) * 100 AS cumulative_pct
FROM cells WHERE score IS NOT NULL
WINDOW board AS (PARTITION BY reporting_year, measure),
       ranked AS (PARTITION BY reporting_year, measure ORDER BY score DESC, stage, risk_type)
QUALIFY row_number() OVER ranked <= 3

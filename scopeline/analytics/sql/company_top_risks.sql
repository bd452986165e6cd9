SELECT ticker, reporting_year, (row_number() OVER ranked)::INTEGER AS position, risk_id, stage, risk_type, inherent_score,
       inherent_score / nullif(sum(inherent_score) OVER (PARTITION BY ticker, reporting_year), 0) * 100 AS share_pct
FROM (SELECT *, likelihood * impact AS inherent_score FROM risk_matrix)
WHERE ticker IS NOT NULL AND inherent_score IS NOT NULL
WINDOW ranked AS (PARTITION BY ticker, reporting_year ORDER BY inherent_score DESC, stage, risk_type, risk_id)
QUALIFY row_number() OVER ranked <= 3

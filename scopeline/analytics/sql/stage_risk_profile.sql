SELECT reporting_year, stage, count(*) AS risks, count(*) FILTER (WHERE score >= 18) AS hotspots,
       sum(score)::BIGINT AS inherent_sum,
       sum(score) / nullif(sum(sum(score)) OVER (PARTITION BY reporting_year), 0) * 100 AS share_pct,
       count(residual_score) AS assessed,
       sum(score - residual_score) / nullif(sum(score) FILTER (WHERE residual_score IS NOT NULL), 0) * 100
           AS control_effect_pct
FROM (SELECT *, likelihood * impact AS score FROM risk_matrix) WHERE score IS NOT NULL GROUP BY reporting_year, stage

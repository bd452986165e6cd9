SELECT r.ticker, (row_number() OVER ranked)::INTEGER AS position, opp_id, risk_id, stage, risk_type,
       likelihood * impact AS inherent_score, opp_name, quantified_value_usd_m, recommended_action
FROM risk_matrix r JOIN opportunity USING (risk_id)
WHERE r.ticker IS NOT NULL AND likelihood * impact >= 18 AND quantified_value_usd_m > 0
  AND reporting_year = (SELECT max(reporting_year) FROM risk_matrix)
WINDOW ranked AS (PARTITION BY r.ticker ORDER BY quantified_value_usd_m DESC, opp_id)
QUALIFY row_number() OVER ranked <= 3

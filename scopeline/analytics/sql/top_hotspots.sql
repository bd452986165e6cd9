SELECT ticker, stage, risk_type, likelihood * impact AS inherent_score, narrative
FROM risk_matrix WHERE likelihood * impact >= 18 ORDER BY 4 DESC, risk_id

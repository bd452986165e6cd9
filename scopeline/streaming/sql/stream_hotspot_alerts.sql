SELECT DISTINCT ticker, reporting_year, stage, risk_type, name, hq_state
FROM risk_matrix LEFT JOIN company USING (ticker)
WHERE ticker IS NOT NULL AND likelihood * impact >= 18

SELECT risk_id, ticker, reporting_year, stage, risk_type, likelihood * impact AS inherent_score, residual_score, narrative
FROM risk_matrix
WHERE likelihood * impact >= 15 AND ticker IN (SELECT ticker FROM company WHERE sbti_validated IS DISTINCT FROM 1)

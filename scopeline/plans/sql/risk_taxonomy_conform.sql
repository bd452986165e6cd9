SELECT risk_id, risk_type,
       CASE translate(trim(risk_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           WHEN 'env' THEN 'env' WHEN 'environmental' THEN 'env'
           WHEN 'carbon' THEN 'carbon'
           WHEN 'social' THEN 'social'
           WHEN 'gov' THEN 'gov' WHEN 'governance' THEN 'gov'
           WHEN 'op' THEN 'op' WHEN 'operational' THEN 'op'
       END AS risk_code,
       CASE WHEN risk_code IS NULL THEN 'unknown' WHEN risk_code = risk_type THEN 'valid' ELSE 'mapped' END AS status
FROM risk_matrix

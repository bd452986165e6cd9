WITH phrases AS (
    SELECT *, regexp_extract(quantified_value, '\$([0-9]+(?:\.[0-9]+)?)(?:[-–]([0-9]+(?:\.[0-9]+)?))?([KMB])',
                             ['low', 'high', 'size']) AS usd,
           CASE usd['size'] WHEN 'K' THEN 0.001 WHEN 'M' THEN 1 WHEN 'B' THEN 1000 END AS millions
    FROM risk_register
)
SELECT * EXCLUDE (usd, millions),
       try_cast(regexp_extract(quantified_value, '([0-9]+(?:\.[0-9]+)?)%', 1) AS DOUBLE) AS pct,
       try_cast(usd['low'] AS DOUBLE) * millions AS usd_m_low,
       coalesce(try_cast(usd['high'] AS DOUBLE) * millions, usd_m_low) AS usd_m_high
FROM phrases

SELECT ['both', 'owner', 'class', 'all'][grouping(owner_function, impact_class) + 1] AS level,
       owner_function, impact_class, count(*) AS opportunities, count(DISTINCT risk_id) AS risks,
       count(quantified_value_usd_m) AS quantified, sum(quantified_value_usd_m) AS value_usd_m,
       avg(quantified_pct_reduction) AS avg_pct_reduction
FROM opportunity GROUP BY CUBE (owner_function, impact_class)

WITH e AS (FROM scope_emissions QUALIFY reporting_year = max(reporting_year) OVER ()),
s AS (FROM pillar_score QUALIFY reporting_year = max(reporting_year) OVER ()),
a AS (FROM supplier_audit QUALIFY reporting_year = max(reporting_year) OVER ()),
r AS (FROM risk_matrix QUALIFY reporting_year = max(reporting_year) OVER ())
SELECT ticker, name,
       (SELECT sum(co2e_mt_million) FROM e WHERE e.ticker = c.ticker) AS total_co2e,
       (SELECT sum(if(scope = 3, co2e_mt_million, 0)) / nullif(sum(co2e_mt_million), 0) * 100
        FROM e WHERE e.ticker = c.ticker) AS scope3_pct,
       (SELECT composite FROM s WHERE s.ticker = c.ticker ORDER BY score_id DESC LIMIT 1) AS composite,
       (SELECT pass_rate_pct FROM a WHERE a.ticker = c.ticker ORDER BY audit_id DESC LIMIT 1) AS pass_rate_pct,
       (SELECT count(*) FROM r WHERE r.ticker = c.ticker) AS risks,
       (SELECT count(*) FROM r WHERE r.ticker = c.ticker AND likelihood * impact >= 18) AS hotspots,
       (SELECT sum(quantified_value_usd_m) FROM r JOIN opportunity USING (risk_id)
        WHERE r.ticker = c.ticker AND likelihood * impact >= 18) AS opportunity_value_usd_m
FROM company c

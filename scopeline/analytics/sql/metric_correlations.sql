WITH metrics(ticker, reporting_year, metric, x) AS (
    SELECT ticker, reporting_year, 'composite', avg(composite) FROM pillar_score GROUP BY ALL
    UNION ALL SELECT ticker, reporting_year, 'inherent_risk', avg(likelihood * impact) FROM risk_matrix GROUP BY ALL
    UNION ALL SELECT ticker, reporting_year, 'pass_rate', avg(pass_rate_pct) FROM supplier_audit GROUP BY ALL
    UNION ALL SELECT ticker, reporting_year, 'scope3_pct',
                     sum(if(scope = 3, co2e_mt_million, 0)) / nullif(sum(co2e_mt_million), 0) * 100
              FROM scope_emissions GROUP BY ALL
)
SELECT reporting_year, a.metric AS metric_a, b.metric AS metric_b, count(*) AS companies,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM metrics a JOIN metrics b USING (ticker, reporting_year)
WHERE a.metric < b.metric AND a.x + b.x IS NOT NULL GROUP BY 1, 2, 3

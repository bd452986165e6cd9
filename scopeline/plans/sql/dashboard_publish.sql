WITH points AS (
    SELECT ticker, 'emissions' AS chart, reporting_year, NULL::VARCHAR AS stage, 'scope' || scope AS series,
           sum(co2e_mt_million) AS value
    FROM scope_emissions WHERE scope BETWEEN 1 AND 3 AND reporting_year BETWEEN 2015 AND 2030 GROUP BY ALL
    UNION ALL
    SELECT ticker, 'score', reporting_year, NULL, series, avg(points)
    FROM (UNPIVOT pillar_score ON pillar_e, pillar_s, pillar_g, composite INTO NAME series VALUE points) GROUP BY ALL
    UNION ALL
    SELECT ticker, 'compliance', reporting_year, NULL, 'pass_rate_pct', avg(pass_rate_pct) FROM supplier_audit GROUP BY ALL
    UNION ALL
    SELECT ticker, 'risk', reporting_year, stage, risk_type, max(likelihood::BIGINT * impact) AS worst
    FROM risk_matrix GROUP BY ALL HAVING worst >= 18
)
SELECT ticker, name, chart, reporting_year, stage, series, value
FROM company LEFT JOIN (FROM points WHERE value IS NOT NULL) USING (ticker)

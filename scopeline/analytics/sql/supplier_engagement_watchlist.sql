WITH yearly AS (
    FROM (SELECT ticker, reporting_year, sum(co2e_mt_million) AS scope3 FROM scope_emissions WHERE scope = 3 GROUP BY ALL)
    JOIN (FROM supplier_audit QUALIFY audit_id = max(audit_id) OVER (PARTITION BY ticker, reporting_year))
    USING (ticker, reporting_year)
)
SELECT y.ticker, y.reporting_year, c.name, y.scope3, p.scope3 AS prior_scope3, y.pass_rate_pct,
       p.pass_rate_pct AS prior_pass_rate_pct, y.suppliers_flagged_high_risk AS flagged_suppliers
FROM yearly y
JOIN yearly p ON p.ticker = y.ticker AND p.reporting_year = y.reporting_year - 1
JOIN company c ON c.ticker = y.ticker
WHERE y.scope3 > p.scope3 AND y.pass_rate_pct < p.pass_rate_pct

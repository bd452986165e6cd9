WITH standing AS (
    FROM supplier_audit WHERE ticker IS NOT NULL
    QUALIFY audit_id = max(audit_id) OVER (PARTITION BY ticker, reporting_year)
)
SELECT a.ticker, a.reporting_year, a.pass_rate_pct, a.pass_rate_pct - p.pass_rate_pct AS pass_rate_change,
       a.suppliers_flagged_high_risk / nullif(a.suppliers_total, 0) * 100 AS flagged_pct,
       a.suppliers_remediated / nullif(a.suppliers_flagged_high_risk, 0) * 100 AS remediated_pct
FROM standing a LEFT JOIN standing p ON p.ticker = a.ticker AND p.reporting_year = a.reporting_year - 1

SELECT 'company' AS object_name, 'table' AS kind,
       'ticker,name,hq_city,hq_state,naics_code,sbti_validated,revenue_usd_bn,employees,public_listed' AS column_names,
       count(*) AS row_count
FROM company
UNION ALL
SELECT 'pillar_score', 'table',
       'score_id,ticker,reporting_year,pillar_e,pillar_s,pillar_g,composite,source,assurance', count(*)
FROM pillar_score
UNION ALL
SELECT 'scope_emissions', 'table',
       'em_id,ticker,reporting_year,scope,co2e_mt_million,source_disclosure,third_party_verified', count(*)
FROM scope_emissions
UNION ALL
SELECT 'supplier_audit', 'table',
       'audit_id,ticker,reporting_year,pass_rate_pct,suppliers_total,suppliers_flagged_high_risk,suppliers_remediated',
       count(*)
FROM supplier_audit
UNION ALL
SELECT 'risk_matrix', 'table',
       'risk_id,ticker,reporting_year,stage,risk_type,likelihood,impact,inherent_score,residual_score,narrative', count(*)
FROM risk_matrix
UNION ALL
SELECT 'opportunity', 'table',
       'opp_id,ticker,risk_id,opp_name,impact_class,quantified_value_usd_m,quantified_pct_reduction,'
           || 'framework_alignment,recommended_action,owner_function', count(*)
FROM opportunity
UNION ALL
SELECT 'sasb_weights', 'table', 'pillar,weight,rationale', 3
UNION ALL
SELECT 'v_latest_composite', 'view', 'name,hq_city,composite,reporting_year', count(*)
FROM (FROM pillar_score QUALIFY reporting_year = max(reporting_year) OVER ()) SEMI JOIN company USING (ticker)
UNION ALL
SELECT 'v_scope3_share', 'view', 'ticker,reporting_year,scope3,total,scope3_pct', count(*)
FROM (SELECT DISTINCT ticker, reporting_year FROM scope_emissions)
UNION ALL
SELECT 'v_top_hotspots', 'view', 'ticker,stage,risk_type,inherent_score,narrative', count(*)
FROM risk_matrix WHERE likelihood * impact >= 18

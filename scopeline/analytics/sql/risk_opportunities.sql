SELECT risk_id, r.ticker, reporting_year, stage, risk_type, likelihood * impact AS inherent_score, opp_id, opp_name,
       impact_class, quantified_value_usd_m, quantified_pct_reduction, recommended_action, owner_function
FROM risk_matrix r LEFT JOIN opportunity USING (risk_id) WHERE likelihood * impact >= 18

SELECT if(grouping(naics_code) = 1, 'all', 'industry') AS level, naics_code, count(*) AS companies,
       count(*) FILTER (WHERE sbti_validated = 1) AS validated, validated / nullif(companies, 0) * 100 AS validated_pct
FROM company GROUP BY ROLLUP (naics_code)

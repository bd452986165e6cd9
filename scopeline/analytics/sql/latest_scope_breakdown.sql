WITH
-- include: latest_breakdown
result AS (SELECT ticker, scope1, scope2, scope3, total, scope3_pct, refused FROM breakdown)
FROM result ORDER BY scope3_pct DESC NULLS LAST

SELECT * EXCLUDE (narrative), likelihood * impact AS inherent_score, count(*) OVER (PARTITION BY grid_id) AS grid_hotspots
FROM risk_cells WHERE likelihood * impact >= 18 ORDER BY grid_id, inherent_score DESC

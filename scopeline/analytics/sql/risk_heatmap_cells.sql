WITH
-- include: drawable_cells
squares AS (
    FROM (SELECT DISTINCT grid_id, risk_type FROM drawable) JOIN (SELECT DISTINCT grid_id, stage FROM drawable) USING (grid_id)
)
SELECT grid_id, risk_type, stage,
       (dense_rank() OVER (PARTITION BY grid_id ORDER BY risk_type) - 1)::INTEGER AS row_index,
       (dense_rank() OVER (PARTITION BY grid_id ORDER BY stage) - 1)::INTEGER AS column_index,
       inherent_score,
       CASE WHEN inherent_score IS NOT NULL THEN least(greatest(inherent_score / 25, 0), 1) END AS intensity,
       inherent_score >= 15 AS emphasis
FROM squares LEFT JOIN drawable USING (grid_id, risk_type, stage)

-- The placed cells of the grids that give no stage and risk type twice.
drawable AS (
    SELECT grid_id, risk_type, stage, likelihood * impact AS inherent_score
    FROM (SELECT *, count(*) OVER (PARTITION BY grid_id, stage, risk_type) AS copies
          FROM risk_cells WHERE stage IS NOT NULL AND risk_type IS NOT NULL)
    QUALIFY max(copies) OVER (PARTITION BY grid_id) = 1
),

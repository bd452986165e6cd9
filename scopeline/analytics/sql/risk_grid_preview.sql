SELECT * EXCLUDE (narrative), likelihood * impact AS inherent_score, narrative,
       count(*) OVER (PARTITION BY grid_id) AS grid_cells
FROM risk_cells QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY cell_no) <= 10

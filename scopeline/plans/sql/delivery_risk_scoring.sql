WITH
-- include: screened_records
risk_cells AS (
    SELECT file_id AS grid_id, * FROM (
-- include: risk_grid_load
    )
),
pillar_score AS (FROM new_scores),
scope_emissions AS (FROM new_emissions)
SELECT * EXCLUDE (register_entries) FROM (
-- include: risk_scoring_run
)

WITH
-- include: latest_breakdown
-- include: drawable_cells
recomputed AS (SELECT 0.40 * pillar_e + 0.35 * pillar_s + 0.25 * pillar_g AS composite FROM pillar_score)
SELECT (SELECT count(*) FROM risk_cells) AS cells,
       (SELECT count(*) FROM risk_cells WHERE likelihood * impact >= 18) AS hotspots,
       (SELECT count(DISTINCT (grid_id, risk_type)) FROM drawable) AS heatmap_rows,
       (SELECT count(composite) FROM recomputed) AS composites,
       (SELECT avg(composite) FROM recomputed) AS avg_composite,
       (SELECT max(reporting_year) FROM scope_emissions) AS latest_year,
       (SELECT avg(scope3_pct) FROM breakdown) AS avg_scope3_pct,
       (SELECT count(*) FROM risk_register) AS register_entries

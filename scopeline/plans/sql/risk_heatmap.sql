WITH
-- include: drawable_cells
result AS (
    SELECT grid_id, risk_type,
           max(inherent_score) FILTER (WHERE stage = 'Bulk Synthesis') AS bulk_synthesis,
           max(inherent_score) FILTER (WHERE stage = 'Chilled Freight') AS chilled_freight,
           max(inherent_score) FILTER (WHERE stage = 'Dose Making') AS dose_making,
           max(inherent_score) FILTER (WHERE stage = 'Feedstock Buying') AS feedstock_buying,
           max(inherent_score) FILTER (WHERE stage = 'Fill & Pack') AS fill_pack,
           max(inherent_score) FILTER (WHERE stage = 'Final Handover') AS final_handover
    FROM drawable GROUP BY ALL
)
FROM result

-- The lines and fields of the four datasets that the batch job loads.
delivered_lines AS (FROM csv_line WHERE dataset IN ('company', 'pillar_score', 'scope_emissions', 'supplier_audit')),
-- include: line_fields

WITH parts AS (
    SELECT file_id, line_no, string_split(line, ',') AS part FROM csv_line WHERE dataset = 'risk_cells' AND line_no > 1
)
SELECT file_id, line_no, nullif(part[1], '') AS stage, nullif(part[2], '') AS risk_type,
       try_cast(part[3] AS INTEGER) AS likelihood, try_cast(part[4] AS INTEGER) AS impact,
       likelihood::BIGINT * impact AS inherent_score,
       nullif(array_to_string(part[6:], ','), '') AS narrative
FROM parts
WHERE len(part) >= 6
  AND (part[3] = '' OR regexp_full_match(part[3], ' *[+-]?[0-9]+ *') AND likelihood IS NOT NULL)
  AND (part[4] = '' OR regexp_full_match(part[4], ' *[+-]?[0-9]+ *') AND impact IS NOT NULL)

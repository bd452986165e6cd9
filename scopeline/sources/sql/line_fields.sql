-- The non-empty delivered_lines, and their unquoted fields.
split_lines AS (
    SELECT dataset, file_id, line_no, line,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+')
                THEN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) END AS fields
    FROM delivered_lines WHERE line <> ''
),
line_fields AS (
    SELECT dataset, file_id, line_no, width, place,
           nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS field,
           regexp_full_match(field, ' *[+-]?[0-9]+ *') AS is_integer,
           regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND coalesce(isfinite(try_cast(field AS DOUBLE)), false) AS is_decimal
    FROM (SELECT *, len(fields) AS width, unnest(fields) AS raw, generate_subscripts(fields, 1) AS place FROM split_lines)
),

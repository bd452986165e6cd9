-- Every record's values by column, and the reason why it breaks its declared schema, if it does.
header_faults AS (
    SELECT dataset, file_id, count(*) AS width, count(*) <> count(DISTINCT col) AS is_bad
    FROM (SELECT dataset, file_id, d.col FROM line_fields f LEFT JOIN (SELECT dataset AS ds, col FROM declared) d
          ON d.ds = f.dataset AND d.col = f.field WHERE line_no = 1)
    GROUP BY ALL
),
named_fields AS (
    SELECT r.dataset, r.file_id, r.line_no, h.field AS col, r.field, d.required,
           r.field IS NOT NULL AND NOT coalesce(CASE d.kind
               WHEN 'int' THEN r.is_integer AND try_cast(r.field AS INTEGER) IS NOT NULL
               WHEN 'bigint' THEN r.is_integer AND try_cast(r.field AS BIGINT) IS NOT NULL
               WHEN 'double' THEN r.is_decimal
           END, true) AS is_bad
    FROM line_fields r
    JOIN line_fields h ON (h.dataset, h.file_id, h.place) = (r.dataset, r.file_id, r.place) AND h.line_no = 1
    JOIN header_faults x ON (x.dataset, x.file_id) = (r.dataset, r.file_id) AND NOT x.is_bad
    JOIN declared d ON d.dataset = r.dataset AND d.col = h.field
    WHERE r.line_no > 1
),
record_values AS (
    SELECT dataset, file_id, line_no, map(list(col), list(field)) AS v, bool_or(is_bad) AS bad_number,
           count(field) FILTER (WHERE required) AS required_values
    FROM named_fields GROUP BY ALL
),
screened_alone AS (
    SELECT dataset, file_id, line_no, line, v,
           CASE WHEN coalesce(h.is_bad, true) THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM h.width THEN 'ragged'
                WHEN bad_number THEN 'bad_number'
                WHEN required_values < (SELECT count(*) FROM declared d WHERE d.dataset = l.dataset AND required)
                    THEN 'missing_value'
           END AS reason
    FROM split_lines l
    LEFT JOIN header_faults h USING (dataset, file_id)
    LEFT JOIN record_values USING (dataset, file_id, line_no)
    WHERE line_no > 1
),

WITH figures AS (
    SELECT 'pillar_score' AS table_name, source, reporting_year, assurance FROM pillar_score
    UNION ALL
    SELECT 'disclosure_feed', provider, reporting_year, assurance
    FROM (SELECT DISTINCT * FROM disclosure_feed) WHERE NOT withdrawn
),
tags AS (
    SELECT table_name, source, reporting_year,
           CASE translate(trim(coalesce(assurance, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               WHEN 'third-party' THEN 'Third-party' WHEN 'management estimate' THEN 'Management estimate'
               WHEN 'synthesized' THEN 'Synthesized' WHEN '' THEN 'Untagged' ELSE 'Other'
           END AS tag,
           count(*) AS row_count
    FROM figures GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY table_name, source, reporting_year) * 100 AS share_pct FROM tags

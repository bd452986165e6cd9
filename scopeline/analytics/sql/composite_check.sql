WITH checked AS (
    SELECT score_id, ticker, reporting_year, pillar_e, pillar_s, pillar_g, composite,
           pillar_e * (SELECT weight FROM sasb_weights WHERE pillar = 'E')
               + pillar_s * (SELECT weight FROM sasb_weights WHERE pillar = 'S')
               + pillar_g * (SELECT weight FROM sasb_weights WHERE pillar = 'G') AS composite_check
    FROM pillar_score
)
SELECT *, abs(composite - composite_check) > 0.051 AS disagrees FROM checked

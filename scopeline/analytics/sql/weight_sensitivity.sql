WITH
-- include: latest_profiles
scored AS (
    SELECT ticker, w, round(pillar_e * w[1] + pillar_s * w[2] + pillar_g * w[3], 6) AS score
    FROM (SELECT *, unnest([[0.40, 0.35, 0.25], [0.40, 0.25, 0.35], [0.35, 0.40, 0.25],
                            [0.35, 0.25, 0.40], [0.25, 0.40, 0.35], [0.25, 0.35, 0.40]]) AS w FROM profiles)
),
ranked AS (SELECT *, rank() OVER (PARTITION BY w ORDER BY score DESC) AS place FROM scored)
SELECT ticker, max(score) FILTER (WHERE w = [0.40, 0.35, 0.25]) AS base_score,
       max(place) FILTER (WHERE w = [0.40, 0.35, 0.25]) AS base_rank, min(place) AS best_rank, max(place) AS worst_rank
FROM ranked GROUP BY ticker

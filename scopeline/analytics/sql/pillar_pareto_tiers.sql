WITH RECURSIVE
-- include: latest_profiles
placed AS (SELECT ticker, hq_state, naics_code, pillar_e, pillar_s, pillar_g FROM profiles JOIN company USING (ticker)),
chains AS (
    SELECT *, 1 AS tier FROM placed
    UNION
    SELECT b.*, a.tier + 1
    FROM chains a JOIN placed b
      ON a.hq_state IS NOT DISTINCT FROM b.hq_state AND a.naics_code IS NOT DISTINCT FROM b.naics_code
     AND a.pillar_e >= b.pillar_e AND a.pillar_s >= b.pillar_s AND a.pillar_g >= b.pillar_g
    WHERE a.pillar_e > b.pillar_e OR a.pillar_s > b.pillar_s OR a.pillar_g > b.pillar_g
)
SELECT * EXCLUDE (tier), max(tier) AS tier FROM chains GROUP BY ALL

-- Each ticker's last complete rating of the latest year.
profiles AS (
    SELECT ticker, pillar_e, pillar_s, pillar_g
    FROM pillar_score
    WHERE reporting_year = (SELECT max(reporting_year) FROM pillar_score)
      AND ticker IS NOT NULL AND pillar_e + pillar_s + pillar_g IS NOT NULL
    QUALIFY score_id = max(score_id) OVER (PARTITION BY ticker)
),

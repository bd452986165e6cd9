WITH
-- include: yearly_series
compared AS (
    SELECT *, median(co2e) OVER w AS median_co2e, co2e / median_co2e AS ratio
    FROM series WHERE co2e > 0 WINDOW w AS (PARTITION BY ticker, scope) QUALIFY count(*) OVER w >= 3
)
SELECT *, if(ratio > 5, 'high', 'low') AS direction FROM compared WHERE ratio > 5 OR ratio < 0.2

SELECT provider, make_timestamp(epoch_us(filed_at))::DATE AS filing_day, count(*) AS filings,
       count(*) FILTER (WHERE scope IS NULL OR scope NOT BETWEEN 1 AND 3) AS bad_scope,
       count(*) FILTER (WHERE reporting_year IS NULL OR reporting_year NOT BETWEEN 2015 AND 2030) AS bad_year,
       count(*) FILTER (WHERE NOT withdrawn AND factor IS NULL) AS bad_unit,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(filed_at) > 86400000000) AS late
FROM (SELECT DISTINCT * FROM disclosure_feed) d LEFT JOIN unit_factor u ON u.unit = trim(d.unit, ' ')
GROUP BY ALL

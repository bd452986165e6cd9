WITH
-- include: usable_disclosures
dated AS (
    SELECT *, year(make_timestamp(epoch_us(received_at))) * 4 + quarter(make_timestamp(epoch_us(received_at))) - 1 AS arrived
    FROM usable
),
known AS (SELECT *, unnest(generate_series(arrived, (SELECT max(arrived) FROM dated))) AS known_in FROM dated),
last_filings AS (
    FROM known
    QUALIFY row_number() OVER (
        PARTITION BY known_in, ticker, facility_id, reporting_year, scope ORDER BY filed_at DESC, disclosure_id DESC) = 1
)
SELECT (known_in // 4) || 'Q' || (known_in % 4 + 1) AS quarter, reporting_year, scope, count(*) AS figures,
       sum(co2e) AS co2e_mt_million
FROM last_filings WHERE NOT withdrawn GROUP BY ALL

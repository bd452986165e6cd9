-- Every record of the four delivered datasets, with the reason why it is refused, if it is.
declared(dataset, col, kind, required) AS (VALUES
    ('company', 'ticker', 'text', true), ('company', 'name', 'text', true),
    ('company', 'hq_city', 'text', false), ('company', 'hq_state', 'text', false),
    ('company', 'naics_code', 'text', false), ('company', 'sbti_validated', 'int', false),
    ('company', 'revenue_usd_bn', 'double', false), ('company', 'employees', 'int', false),
    ('company', 'public_listed', 'int', false),
    ('pillar_score', 'ticker', 'text', false), ('pillar_score', 'reporting_year', 'int', true),
    ('pillar_score', 'pillar_e', 'double', false), ('pillar_score', 'pillar_s', 'double', false),
    ('pillar_score', 'pillar_g', 'double', false), ('pillar_score', 'composite', 'double', false),
    ('pillar_score', 'source', 'text', false), ('pillar_score', 'assurance', 'text', false),
    ('scope_emissions', 'ticker', 'text', false), ('scope_emissions', 'reporting_year', 'int', true),
    ('scope_emissions', 'scope', 'int', true), ('scope_emissions', 'co2e_mt_million', 'double', true),
    ('scope_emissions', 'source_disclosure', 'text', false), ('scope_emissions', 'third_party_verified', 'int', false),
    ('supplier_audit', 'ticker', 'text', false), ('supplier_audit', 'reporting_year', 'int', true),
    ('supplier_audit', 'pass_rate_pct', 'double', false), ('supplier_audit', 'suppliers_total', 'int', false),
    ('supplier_audit', 'suppliers_flagged_high_risk', 'int', false),
    ('supplier_audit', 'suppliers_remediated', 'int', false)
),
-- include: split_lines
-- include: screened_alone
screened AS (
    SELECT * REPLACE (coalesce(reason, CASE WHEN dataset = 'company'
        AND row_number() OVER (PARTITION BY dataset, reason, v['ticker'] ORDER BY file_id, line_no) > 1
        THEN 'repeated_key' END) AS reason)
    FROM screened_alone
),
filed_company AS (
    SELECT file_id, v['ticker'] AS ticker, v['name'] AS name, v['hq_city'] AS hq_city, v['hq_state'] AS hq_state,
           v['naics_code'] AS naics_code,
           if(map_contains(v, 'sbti_validated'), try_cast(v['sbti_validated'] AS INTEGER), 0) AS sbti_validated,
           try_cast(v['revenue_usd_bn'] AS DOUBLE) AS revenue_usd_bn, try_cast(v['employees'] AS INTEGER) AS employees,
           if(map_contains(v, 'public_listed'), try_cast(v['public_listed'] AS INTEGER), 1) AS public_listed
    FROM screened WHERE dataset = 'company' AND reason IS NULL
),
new_company AS (SELECT * EXCLUDE (file_id) FROM filed_company),
filed_scores AS (
    SELECT file_id, v['ticker'] AS ticker, try_cast(v['reporting_year'] AS INTEGER) AS reporting_year,
           try_cast(v['pillar_e'] AS DOUBLE) AS pillar_e, try_cast(v['pillar_s'] AS DOUBLE) AS pillar_s,
           try_cast(v['pillar_g'] AS DOUBLE) AS pillar_g, try_cast(v['composite'] AS DOUBLE) AS composite,
           v['source'] AS source, v['assurance'] AS assurance
    FROM screened WHERE dataset = 'pillar_score' AND reason IS NULL
),
new_scores AS (SELECT * EXCLUDE (file_id) FROM filed_scores),
new_emissions AS (
    SELECT file_id, line_no, v['ticker'] AS ticker, try_cast(v['reporting_year'] AS INTEGER) AS reporting_year,
           try_cast(v['scope'] AS INTEGER) AS scope, try_cast(v['co2e_mt_million'] AS DOUBLE) AS co2e_mt_million,
           v['source_disclosure'] AS source_disclosure,
           if(map_contains(v, 'third_party_verified'), try_cast(v['third_party_verified'] AS INTEGER), 0)
               AS third_party_verified
    FROM screened WHERE dataset = 'scope_emissions' AND reason IS NULL
),
valid_emissions AS (FROM new_emissions WHERE scope BETWEEN 1 AND 3 AND reporting_year BETWEEN 2015 AND 2030),
filed_audits AS (
    SELECT file_id, v['ticker'] AS ticker, try_cast(v['reporting_year'] AS INTEGER) AS reporting_year,
           try_cast(v['pass_rate_pct'] AS DOUBLE) AS pass_rate_pct,
           try_cast(v['suppliers_total'] AS INTEGER) AS suppliers_total,
           try_cast(v['suppliers_flagged_high_risk'] AS INTEGER) AS suppliers_flagged_high_risk,
           try_cast(v['suppliers_remediated'] AS INTEGER) AS suppliers_remediated
    FROM screened WHERE dataset = 'supplier_audit' AND reason IS NULL
),
new_audits AS (SELECT * EXCLUDE (file_id) FROM filed_audits),

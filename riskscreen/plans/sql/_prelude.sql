-- Shared steps of the expected-result SQL (DuckDB), written as common table expressions
-- over the views client_rows, uploads, watchlists and audit_attempts.
-- Each query file is a SELECT that may use any of these names.
lines AS (
    SELECT DISTINCT
        row_id, upload_id, line_no,
        CASE WHEN name = '' OR name IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE name END AS name,
        CASE WHEN age = '' OR age IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE age END AS age,
        CASE WHEN country = '' OR country IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country END AS country,
        CASE WHEN is_verified = '' OR is_verified IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE is_verified END AS is_verified,
        CASE WHEN transaction_amount = '' OR transaction_amount IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE transaction_amount END AS transaction_amount,
        CASE WHEN risk_score = '' OR risk_score IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE risk_score END AS risk_score,
        CASE WHEN notes = '' OR notes IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE notes END AS notes
    FROM client_rows
),
stripped AS (
    SELECT *,
        regexp_replace(age, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS age_s,
        regexp_replace(country, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country_s,
        regexp_replace(is_verified, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS verified_s,
        regexp_replace(transaction_amount, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS amount_s,
        regexp_replace(risk_score, '^[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS risk_s
    FROM lines
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(age_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(age_s AS DOUBLE)) THEN TRY_CAST(age_s AS DOUBLE) END AS age_d,
        CASE WHEN regexp_full_match(amount_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(amount_s AS DOUBLE)) THEN TRY_CAST(amount_s AS DOUBLE) END AS amount_d,
        CASE WHEN regexp_full_match(risk_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(risk_s AS DOUBLE)) THEN TRY_CAST(risk_s AS DOUBLE) END AS risk_d
    FROM stripped
),
clients AS (
    SELECT row_id, upload_id, line_no, name,
        CASE WHEN age_d >= -9223372036854775808.0::DOUBLE AND age_d < 9223372036854775808.0::DOUBLE THEN CAST(trunc(age_d) AS BIGINT) END AS age,
        country_s AS country,
        coalesce(lower(verified_s) IN ('true', '1', 'yes'), false) AS is_verified,
        amount_d AS transaction_amount,
        risk_d AS risk_score
    FROM parsed
),
line_flags AS (
    SELECT upload_id, row_id, line_no, name, age, country, transaction_amount, risk_score, is_verified, notes,
        (name IS NULL AND age IS NULL AND country IS NULL AND is_verified IS NULL AND transaction_amount IS NULL AND risk_score IS NULL AND notes IS NULL) AS f_empty,
        age_d IS NULL AS f_age,
        amount_d IS NULL AS f_amount,
        NOT coalesce(risk_d BETWEEN 1 AND 4, false) AS f_risk,
        NOT coalesce(lower(is_verified) IN ('true', 'false', '1', '0', 'yes', 'no'), false) AS f_kyc
    FROM parsed
),
checked_uploads AS (
    SELECT upload_id FROM uploads
    WHERE list_has_all(header, ['name', 'age', 'country', 'is_verified', 'transaction_amount', 'risk_score'])
),
current_doc AS (
    SELECT * FROM watchlists ORDER BY published_at DESC, watchlist_id DESC LIMIT 1
),
sanctioned_idx AS (
    SELECT sanctioned_countries AS arr, unnest(generate_series(1, len(sanctioned_countries))) AS i FROM current_doc
),
high_risk_idx AS (
    SELECT high_risk_countries AS arr, unnest(generate_series(1, len(high_risk_countries))) AS i FROM current_doc
),
entries AS (
    SELECT CAST(i - 1 AS BIGINT) AS position, 'sanctioned' AS category, arr[i].country AS country,
           arr[i].list AS list, arr[i].risk_level AS risk_level, CAST(NULL AS VARCHAR) AS reason
    FROM sanctioned_idx
    UNION ALL
    SELECT CAST(i - 1 AS BIGINT), 'high_risk', arr[i].country, NULL, NULL, arr[i].reason
    FROM high_risk_idx
),
countries AS (
    SELECT country, bool_or(category = 'sanctioned') AS is_sanctioned
    FROM entries WHERE country IS NOT NULL GROUP BY country
),
flagged AS (
    SELECT c.*, w.is_sanctioned
    FROM clients c LEFT JOIN countries w ON c.country = w.country
    WHERE c.age IS NOT NULL AND c.transaction_amount IS NOT NULL
),
missing_cols AS (
    SELECT upload_id,
        list_filter(['name', 'age', 'country', 'is_verified', 'transaction_amount', 'risk_score'],
                    lambda x: NOT coalesce(list_contains(header, x), false)) AS missing
    FROM uploads
),
line_stats AS (
    SELECT upload_id, count(*) AS n_lines,
        count(*) FILTER (WHERE f_empty) AS v2, count(*) FILTER (WHERE f_age) AS v3,
        count(*) FILTER (WHERE f_amount) AS v4, count(*) FILTER (WHERE f_risk) AS v5,
        count(*) FILTER (WHERE f_kyc) AS v6
    FROM line_flags GROUP BY upload_id
),
dup_names AS (
    SELECT upload_id, name, count(*) AS occurrences, min(line_no) AS first_line_no
    FROM lines GROUP BY upload_id, name HAVING count(*) > 1
),
dup_stats AS (
    SELECT upload_id, count(*) AS v7,
        string_agg(name, ', ' ORDER BY first_line_no) FILTER (WHERE name IS NOT NULL) AS names
    FROM dup_names GROUP BY upload_id
),
per_upload_checks AS (
    SELECT m.upload_id, len(m.missing) AS v1, array_to_string(m.missing, ', ') AS missing_text,
        coalesce(s.v2, 0) AS v2, coalesce(s.v3, 0) AS v3, coalesce(s.v4, 0) AS v4,
        coalesce(s.v5, 0) AS v5, coalesce(s.v6, 0) AS v6, coalesce(d.v7, 0) AS v7, coalesce(d.names, '') AS names
    FROM missing_cols m LEFT JOIN line_stats s USING (upload_id) LEFT JOIN dup_stats d USING (upload_id)
),
report AS (
    SELECT upload_id, CAST(check_no AS BIGINT) AS check_no, check_name, violations = 0 AS passed,
        CAST(violations AS BIGINT) AS violations, CASE WHEN violations > 0 THEN message END AS message
    FROM (
        SELECT upload_id, 1 AS check_no, 'check_required_columns' AS check_name, v1 AS violations,
               'Missing columns: ' || missing_text AS message FROM per_upload_checks
        UNION ALL SELECT upload_id, 2, 'check_empty_rows', v2, 'File contains completely empty rows — please clean your data.' FROM per_upload_checks WHERE v1 = 0
        UNION ALL SELECT upload_id, 3, 'check_age_numeric', v3, 'Column age contains non-numeric values.' FROM per_upload_checks WHERE v1 = 0
        UNION ALL SELECT upload_id, 4, 'check_amount_numeric', v4, 'Column transaction_amount contains non-numeric values.' FROM per_upload_checks WHERE v1 = 0
        UNION ALL SELECT upload_id, 5, 'check_risk_score_range', v5, 'Column risk_score must contain values between 1 and 4.' FROM per_upload_checks WHERE v1 = 0
        UNION ALL SELECT upload_id, 6, 'check_verified_domain', v6, 'Column is_verified must be True/False, Yes/No, or 1/0.' FROM per_upload_checks WHERE v1 = 0
        UNION ALL SELECT upload_id, 7, 'check_duplicate_names', v7, 'Duplicate names found: ' || names FROM per_upload_checks WHERE v1 = 0
    )
),
verdicts AS (
    SELECT u.upload_id,
        coalesce(f.failed, 0) = 0 AS accepted,
        CAST(coalesce(f.failed, 0) AS BIGINT) AS failed_checks,
        CAST(coalesce(s.n_lines, 0) AS BIGINT) AS lines
    FROM uploads u
    LEFT JOIN (SELECT upload_id, count(*) FILTER (WHERE NOT passed) AS failed FROM report GROUP BY upload_id) f USING (upload_id)
    LEFT JOIN line_stats s USING (upload_id)
),
scoring_input AS (
    SELECT 'default' AS variant, f.*, CAST(50000 AS BIGINT) AS p_tx_limit, CAST(18 AS BIGINT) AS p_min_age FROM flagged f
    UNION ALL
    SELECT 'job' AS variant, f.*, u.tx_limit, u.min_age
    FROM flagged f JOIN uploads u USING (upload_id) JOIN verdicts v USING (upload_id)
    WHERE v.accepted
),
factors AS (
    SELECT f.*,
        CAST(CASE WHEN is_sanctioned THEN 100 WHEN NOT is_sanctioned THEN 60 ELSE 0 END AS BIGINT) AS country_score,
        CASE WHEN is_sanctioned THEN 'Sanctioned jurisdiction' WHEN NOT is_sanctioned THEN 'FATF high-risk jurisdiction' ELSE 'Standard jurisdiction' END AS country_note,
        CAST(least(100.0::DOUBLE, round_even(transaction_amount / (CAST(p_tx_limit AS DOUBLE) * 2.0::DOUBLE) * 100.0::DOUBLE, 0)) AS BIGINT) AS tx_score,
        CAST(CASE WHEN is_verified THEN 0 ELSE 100 END AS BIGINT) AS kyc_score,
        CAST(CASE WHEN age < p_min_age THEN 100 WHEN age < 25 THEN 30 ELSE 0 END AS BIGINT) AS age_score,
        CASE
            WHEN is_sanctioned THEN 'BLOCKED: Sanctioned country (' || country || ')'
            WHEN NOT is_verified THEN 'BLOCKED: KYC not verified'
            WHEN age < p_min_age THEN 'BLOCKED: Underage (age ' || CAST(age AS VARCHAR) || ', minimum ' || CAST(p_min_age AS VARCHAR) || ')'
            WHEN transaction_amount > CAST(p_tx_limit AS DOUBLE) THEN 'BLOCKED: Transaction limit crossed (£' || format('{:,.0f}', transaction_amount) || ' > £' || format('{:,}', p_tx_limit) || ')'
            ELSE 'APPROVED'
        END AS decision
    FROM scoring_input f
),
weighted AS (
    SELECT *,
        CAST(round_even(country_score * 0.4::DOUBLE + tx_score * 0.3::DOUBLE + kyc_score * 0.2::DOUBLE + age_score * 0.1::DOUBLE, 0) AS BIGINT) AS weighted_score
    FROM factors
),
all_screened AS (
    SELECT variant, row_id, upload_id, line_no, name, age, country, is_verified, transaction_amount, risk_score,
        decision,
        CASE WHEN decision = 'APPROVED' THEN 'APPROVED' ELSE 'BLOCKED' END AS status,
        country_score, country_note, tx_score, kyc_score, age_score, weighted_score,
        CASE WHEN weighted_score BETWEEN 0 AND 35 THEN 'Low'
             WHEN weighted_score BETWEEN 36 AND 60 THEN 'Medium'
             WHEN weighted_score BETWEEN 61 AND 80 THEN 'High'
             WHEN weighted_score BETWEEN 81 AND 100 THEN 'Critical'
             ELSE 'Low' END AS rag_rating
    FROM weighted
),
screened AS (
    SELECT * EXCLUDE (variant) FROM all_screened WHERE variant = 'default'
),
job_screened AS (
    SELECT * EXCLUDE (variant) FROM all_screened WHERE variant = 'job'
),
job_records AS (
    SELECT u.upload_id, u.session_id, u.uploaded_at AS "timestamp",
        CASE WHEN u.analyst IS NULL OR u.analyst = '' THEN 'Not specified' ELSE u.analyst END AS analyst,
        u.file_name AS file_screened,
        CAST(coalesce(c.total, 0) AS BIGINT) AS total_clients,
        CAST(coalesce(c.approved, 0) AS BIGINT) AS approved,
        CAST(coalesce(c.blocked, 0) AS BIGINT) AS blocked,
        CAST(coalesce(c.high_critical, 0) AS BIGINT) AS high_critical,
        CASE WHEN coalesce(c.total, 0) = 0 THEN 0.0::DOUBLE
             ELSE round_even(CAST(c.blocked AS DOUBLE) / CAST(c.total AS DOUBLE) * 1000.0::DOUBLE, 0) / 10.0::DOUBLE END AS block_rate_pct,
        u.tx_limit, u.min_age
    FROM uploads u
    JOIN verdicts v ON v.upload_id = u.upload_id AND v.accepted
    LEFT JOIN (
        SELECT upload_id, count(*) AS total,
            count(*) FILTER (WHERE status = 'APPROVED') AS approved,
            count(*) FILTER (WHERE status = 'BLOCKED') AS blocked,
            count(*) FILTER (WHERE rag_rating IN ('High', 'Critical')) AS high_critical,
            count(*) FILTER (WHERE rag_rating = 'Low') AS low,
            count(*) FILTER (WHERE rag_rating = 'Medium') AS medium,
            count(*) FILTER (WHERE rag_rating = 'High') AS high,
            count(*) FILTER (WHERE rag_rating = 'Critical') AS critical
        FROM job_screened GROUP BY upload_id
    ) c ON c.upload_id = u.upload_id
),
attempts AS (
    SELECT DISTINCT run_id, session_id, "timestamp", analyst, file_screened, total_clients, approved, blocked,
        high_critical, block_rate_pct, tx_limit, min_age
    FROM audit_attempts
),
audit_log AS (
    SELECT run_id, session_id, "timestamp", analyst, file_screened, total_clients, approved, blocked,
        high_critical, block_rate_pct, tx_limit, min_age
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY session_id, file_screened, date_trunc('minute', "timestamp")
            ORDER BY "timestamp", run_id) AS rn
        FROM attempts
    ) WHERE rn = 1
)

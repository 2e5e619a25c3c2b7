-- Every export line with its outcome and its typed fields.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS text, ',("(?:[^"]|"")*"|[^",][^,]*|)' AS field
    FROM export_lines
), split AS (
    SELECT *, list_transform(regexp_extract_all(',' || text, field, 1), lambda raw:
        nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')) AS f
    FROM lines
)
SELECT file_name, f[1] AS customer_id, f[2] AS gender, try_cast(f[3] AS INT) AS senior_citizen, f[4] AS partner,
    f[5] AS dependents, try_cast(f[6] AS INT) AS tenure, f[7] AS phone_service, f[8] AS multiple_lines,
    f[9] AS internet_service, f[10] AS online_security, f[11] AS online_backup, f[12] AS device_protection,
    f[13] AS tech_support, f[14] AS streaming_tv, f[15] AS streaming_movies, f[16] AS contract,
    f[17] AS paperless_billing, f[18] AS payment_method, try_cast(f[19] AS DOUBLE) AS monthly_charges,
    f[20] AS total_charges, f[21] AS churn,
    CASE WHEN line_no = 1 OR regexp_full_match(text, ' *') THEN 'skipped'
         WHEN len(f) < 21 OR NOT regexp_full_match(',' || text, '(' || field || ')*')
              OR (f[3] IS NOT NULL AND (senior_citizen IS NULL OR NOT regexp_full_match(f[3], '[+-]?[0-9]+')))
              OR (f[6] IS NOT NULL AND (tenure IS NULL OR NOT regexp_full_match(f[6], '[+-]?[0-9]+')))
              OR NOT regexp_full_match(f[19], {{decimal_pattern}}) THEN 'malformed'
         ELSE 'loaded' END AS outcome
FROM split

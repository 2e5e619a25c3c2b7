-- Every fault of every logged scoring request.
WITH requests AS MATERIALIZED {{parsed_requests}}, allowed AS {{allowed_values}}, fields AS (
    SELECT request_id, record_no, field_name, item ->> field_name AS text,
        CASE WHEN regexp_full_match(text, {{decimal_pattern}}) THEN try_cast(text AS DOUBLE) END AS number
    FROM (SELECT request_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS record_no FROM requests)
    JOIN (
        SELECT column_name FROM allowed UNION VALUES ('tenure'), ('monthly_charges'), ('total_charges')
    ) AS attributes(field_name) ON true
)
SELECT request_id, record_no, field_name, CASE WHEN text IS NULL THEN 'missing' ELSE 'invalid' END AS problem
FROM fields LEFT JOIN allowed ON column_name = field_name AND value = text
WHERE CASE WHEN field_name = 'senior_citizen' THEN number IN (0, 1)
           WHEN field_name = 'tenure' THEN number BETWEEN 0 AND 100 AND number = floor(number)
           WHEN field_name LIKE '%charges' THEN isfinite(number) AND number >= 0
           ELSE value IS NOT NULL END IS NOT true
UNION ALL
SELECT request_id, 0, 'payload', 'malformed' FROM requests WHERE items IS NULL

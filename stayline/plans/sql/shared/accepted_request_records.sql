-- The typed records of the requests without faults, told apart by `id`.
SELECT request_id || '/' || record_no AS id, request_id, record_no, caller, sent_at, endpoint,
    coalesce(item ->> 'customer_id', 'UNKNOWN') AS customer_id,
    (item ->> 'senior_citizen')::DOUBLE::INT AS senior_citizen, (item ->> 'tenure')::DOUBLE::INT AS tenure,
    (item ->> 'monthly_charges')::DOUBLE AS monthly_charges, (item ->> 'total_charges')::DOUBLE AS total_charges,
    unnest(from_json(item, '{
        "gender": "VARCHAR", "partner": "VARCHAR", "dependents": "VARCHAR", "phone_service": "VARCHAR",
        "multiple_lines": "VARCHAR", "internet_service": "VARCHAR", "online_security": "VARCHAR",
        "online_backup": "VARCHAR", "device_protection": "VARCHAR", "tech_support": "VARCHAR",
        "streaming_tv": "VARCHAR", "streaming_movies": "VARCHAR", "contract": "VARCHAR",
        "paperless_billing": "VARCHAR", "payment_method": "VARCHAR"}'))
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS record_no
    FROM {{parsed_requests}} ANTI JOIN {{request_violations}} USING (request_id)
)

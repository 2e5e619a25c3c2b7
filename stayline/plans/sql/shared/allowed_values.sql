-- Every allowed pair of categorical column and value, as text. The label is not among them.
SELECT unnest(names) AS column_name, value
FROM (
    SELECT names, unnest(choices) AS value
    FROM (VALUES
        (['gender'], ['Male', 'Female']),
        (['senior_citizen'], ['0', '1']),
        (['partner', 'dependents', 'phone_service', 'paperless_billing'], ['Yes', 'No']),
        (['multiple_lines'], ['Yes', 'No', 'No phone service']),
        (['internet_service'], ['DSL', 'Fiber optic', 'No']),
        (['online_security', 'online_backup', 'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies'],
         ['Yes', 'No', 'No internet service']),
        (['contract'], ['Month-to-month', 'One year', 'Two year']),
        (['payment_method'],
         ['Electronic check', 'Mailed check', 'Bank transfer (automatic)', 'Credit card (automatic)'])
    ) AS domains(names, choices)
)

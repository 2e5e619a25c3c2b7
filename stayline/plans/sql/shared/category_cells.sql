-- The 16 categories of the current row, as a list of names and values.
[
    {'column_name': 'gender', 'value': gender},
    {'column_name': 'senior_citizen', 'value': senior_citizen::VARCHAR},
    {'column_name': 'partner', 'value': partner},
    {'column_name': 'dependents', 'value': dependents},
    {'column_name': 'phone_service', 'value': phone_service},
    {'column_name': 'multiple_lines', 'value': multiple_lines},
    {'column_name': 'internet_service', 'value': internet_service},
    {'column_name': 'online_security', 'value': online_security},
    {'column_name': 'online_backup', 'value': online_backup},
    {'column_name': 'device_protection', 'value': device_protection},
    {'column_name': 'tech_support', 'value': tech_support},
    {'column_name': 'streaming_tv', 'value': streaming_tv},
    {'column_name': 'streaming_movies', 'value': streaming_movies},
    {'column_name': 'contract', 'value': contract},
    {'column_name': 'paperless_billing', 'value': paperless_billing},
    {'column_name': 'payment_method', 'value': payment_method}
]

-- The rows of `subjects` with the eight features, and with non-finite charges as null.
SELECT *,
    {{tenure_bucket}} AS tenure_bucket,
    CASE WHEN tenure IS NOT NULL THEN total_charges / greatest(tenure, 1) END AS avg_monthly_spend,
    CASE WHEN avg_monthly_spend IS NOT NULL THEN monthly_charges / greatest(avg_monthly_spend, 1) END
        AS charge_increase_ratio,
    len(list_filter([phone_service, multiple_lines, online_security, online_backup, device_protection, tech_support,
                     streaming_tv, streaming_movies], lambda service: service = 'Yes'))::INT AS num_services,
    coalesce(online_security = 'Yes' OR tech_support = 'Yes', false)::INT AS has_protection_bundle,
    coalesce(contains(translate(payment_method, 'AUTOMIC', 'automic'), 'automatic'), false)::INT AS is_auto_pay,
    coalesce(contract = 'Month-to-month', false)::INT AS is_month_to_month,
    coalesce(internet_service = 'Fiber optic' AND tech_support = 'No', false)::INT AS fiber_no_support
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
        CASE WHEN isfinite(total_charges) THEN total_charges END AS total_charges)
    FROM subjects
)

-- The eight features of every uploaded record.
WITH subjects AS (SELECT * FROM batch_records)
SELECT record_id, tenure_bucket, avg_monthly_spend, charge_increase_ratio, num_services,
    has_protection_bundle, is_auto_pay, is_month_to_month, fiber_no_support
FROM {{featured}}

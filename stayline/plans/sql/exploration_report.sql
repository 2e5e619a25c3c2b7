-- How leavers differ from stayers.
SELECT churn, count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share,
    median(tenure) AS median_tenure, median(monthly_charges) AS median_monthly_charges,
    median(total_charges) AS median_total_charges,
    avg((contract = 'Month-to-month')::INT) AS month_to_month_share,
    avg((internet_service = 'Fiber optic')::INT) AS fiber_share,
    avg((payment_method = 'Electronic check')::INT) AS electronic_check_share
FROM {{clean_subscribers}} GROUP BY churn

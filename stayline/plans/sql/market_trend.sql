-- Each plan's latest subscriptions of the year, in millions.
SELECT year(report_date)::INT AS report_year,
    last(subscriptions ORDER BY report_date) FILTER (plan_type = 'total') / 1e6 AS total_millions,
    last(subscriptions ORDER BY report_date) FILTER (plan_type = 'postpaid') / 1e6 AS postpaid_millions,
    last(subscriptions ORDER BY report_date) FILTER (plan_type = 'prepaid') / 1e6 AS prepaid_millions
FROM market_series GROUP BY report_year

-- The deployed model's verdict on every row of `subjects`.
WITH margins AS (
    SELECT id, cal_slope, cal_shift, intercept + list_sum(list(contribution ORDER BY term_id)) AS margin
    FROM {{term_contributions}} JOIN model_members USING (member_id)
    GROUP BY id, member_id, intercept, cal_slope, cal_shift
), probabilities AS (
    SELECT id,
        list_avg(list_sort(list(1 / (1 + exp(-(cal_slope * margin + cal_shift)))))) AS probability,
        avg(1 / (1 + exp(-margin))) AS uncalibrated
    FROM margins GROUP BY id
)
SELECT *,
    round_even(probability * 1e4, 0) / 1e4 AS churn_probability,
    CASE WHEN churn_probability >= 0.1882 THEN 'High' WHEN churn_probability >= 0.0941 THEN 'Medium' ELSE 'Low' END
        AS risk_tier,
    (SELECT arg_min(model_version, member_id) FROM model_members) AS model_version
FROM subjects JOIN probabilities USING (id)

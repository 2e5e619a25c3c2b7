-- Brier scores with and without calibration on the same rows.
SELECT count(*) AS n_rows, avg((prob - y_true) ^ 2) AS brier_calibrated,
    avg((prob_uncal - y_true) ^ 2) AS brier_uncalibrated, brier_uncalibrated - brier_calibrated AS gain,
    CASE WHEN abs(gain) < 0.0001 THEN 'no_gain' WHEN gain > 0 THEN 'passed' ELSE 'failed' END AS verdict
FROM {{usable_holdout}} WHERE prob_uncal BETWEEN 0 AND 1 HAVING count(*) > 0

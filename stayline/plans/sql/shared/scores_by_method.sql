-- Labelled out-of-fold rows on which all three scores are valid, once per method.
SELECT y_true, monthly_charges,
    unnest(['uncalibrated', 'sigmoid', 'isotonic']) AS method, unnest([prob_uncal, prob_sigmoid, prob_isotonic]) AS prob
FROM oof_scores
WHERE y_true IN (0, 1) AND prob_uncal BETWEEN 0 AND 1 AND prob_sigmoid BETWEEN 0 AND 1 AND prob_isotonic BETWEEN 0 AND 1

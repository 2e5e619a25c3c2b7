-- The out-of-fold rows on which thresholds are chosen.
SELECT y_true, prob_isotonic AS prob, monthly_charges
FROM oof_scores WHERE y_true IN (0, 1) AND prob_isotonic BETWEEN 0 AND 1

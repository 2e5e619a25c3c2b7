-- Held-out rows with a label and a valid champion score.
SELECT * FROM holdout_scores WHERE y_true IN (0, 1) AND prob BETWEEN 0 AND 1

-- Stored experiments' rows with a label and a valid score.
SELECT * FROM experiment_scores WHERE y_true IN (0, 1) AND prob BETWEEN 0 AND 1

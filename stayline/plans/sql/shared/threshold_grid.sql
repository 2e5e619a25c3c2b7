-- The 100 thresholds from 0.01 to 0.99.
SELECT range::INT AS grid_no, CASE WHEN range = 99 THEN 0.99e0 ELSE 0.01e0 + range * (0.98e0 / 99) END AS threshold
FROM range(100)

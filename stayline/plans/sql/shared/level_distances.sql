-- Distances between each `grp` of `levels_now` and the whole of `levels_before`, both holding (column_name, value).
WITH groups AS (SELECT DISTINCT grp, column_name FROM levels_now), levels AS (
    SELECT grp, column_name, value, sum(old) AS old, sum(new) AS new
    FROM (
        SELECT grp, column_name, value, 0 AS old, 1 AS new FROM levels_now
        UNION ALL
        SELECT grp, column_name, value, n, 0
        FROM (SELECT column_name, value, count(*) AS n FROM levels_before GROUP BY ALL) JOIN groups USING (column_name)
    )
    WHERE value IS NOT NULL GROUP BY grp, column_name, value
), shares AS (
    SELECT *, old / n_old AS p, new / n_new AS q,
        n_old * (old + new) / (n_old + n_new) AS old_expected, n_new * (old + new) / (n_old + n_new) AS new_expected
    FROM (
        SELECT *, nullif(sum(old) OVER whole, 0) AS n_old, nullif(sum(new) OVER whole, 0) AS n_new
        FROM levels WINDOW whole AS (PARTITION BY grp, column_name)
    )
)
SELECT grp, column_name, coalesce(sum(new), 0)::BIGINT AS n_current, count(*) FILTER (old = 0) AS n_new_levels,
    sqrt(abs(sum(CASE WHEN p = 0 THEN 0 ELSE p * ln(2 * p / (p + q)) END
               + CASE WHEN q = 0 THEN 0 ELSE q * ln(2 * q / (p + q)) END)) / 2) AS js_distance,
    sum((old - old_expected) ^ 2 / old_expected + (new - new_expected) ^ 2 / new_expected) AS chi_square,
    coalesce(js_distance >= 0.1, false) AS drifted
FROM groups LEFT JOIN shares USING (grp, column_name)
GROUP BY grp, column_name

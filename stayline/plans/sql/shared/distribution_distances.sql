-- Distances between each `grp` of `now` and the whole of `before`, both holding (column_name, value).
WITH groups AS (SELECT DISTINCT grp, column_name FROM now), points AS (
    SELECT grp, column_name, value, sum(old) AS old, sum(1 - old) AS new
    FROM (
        SELECT grp, column_name, value, 0 AS old FROM now
        UNION ALL
        SELECT grp, column_name, value, 1 FROM before JOIN groups USING (column_name)
    )
    WHERE isfinite(value) GROUP BY grp, column_name, value
), gaps AS (
    SELECT *, lead(value) OVER rising - value AS width,
        abs(sum(old) OVER rising / nullif(sum(old) OVER whole, 0)
            - sum(new) OVER rising / nullif(sum(new) OVER whole, 0)) AS gap
    FROM points
    WINDOW whole AS (PARTITION BY grp, column_name), rising AS (PARTITION BY grp, column_name ORDER BY value)
), deviations AS (SELECT column_name, stddev_pop(value) AS deviation FROM before GROUP BY column_name)
SELECT grp, column_name, coalesce(sum(old), 0)::BIGINT AS n_reference, coalesce(sum(new), 0)::BIGINT AS n_current,
    max(gap) AS ks, sum(gap * coalesce(width, 0)) / greatest(max(deviation), 0.001) AS wasserstein,
    coalesce(wasserstein >= 0.1, false) AS drifted
FROM groups LEFT JOIN gaps USING (grp, column_name) LEFT JOIN deviations USING (column_name)
GROUP BY grp, column_name

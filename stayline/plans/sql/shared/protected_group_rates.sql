-- Rates of the four protected groups per `grp` of `decided` (grp, gender, senior_citizen, y_true, prob).
WITH rates AS (
    SELECT grp, attribute_name, subgroup, count(*) FILTER (inside) AS n_records,
        count(*) FILTER (inside AND y_true = 1) AS churners,
        coalesce(avg(y_true) FILTER (inside), 0) AS base_rate,
        coalesce(avg((prob >= 0.1882)::INT) FILTER (inside), 0) AS contact_rate,
        coalesce(count(*) FILTER (inside AND y_true = 1 AND prob >= 0.1882) / nullif(churners, 0), 0) AS recall_at_tau
    FROM (
        SELECT *, unnest(['gender', 'gender', 'senior_citizen', 'senior_citizen']) AS attribute_name,
            unnest(['Female', 'Male', '0', '1']) AS subgroup,
            unnest([gender = 'Female', gender = 'Male', senior_citizen = 0, senior_citizen = 1]) AS inside
        FROM decided
    )
    GROUP BY grp, attribute_name, subgroup
)
SELECT *, max(recall_at_tau) OVER pair - min(recall_at_tau) OVER pair AS recall_gap
FROM rates WINDOW pair AS (PARTITION BY grp, attribute_name)

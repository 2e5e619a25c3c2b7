-- Profit and recall gaps of the stored fairness options, and the choice among them.
WITH decided AS (
    SELECT *, experiment AS grp, 0.1882e0 AS tau FROM {{usable_experiments}}
    WHERE experiment IN ('all_features', 'no_gender', 'no_gender_senior')
), judged AS (SELECT * FROM decided), gaps AS (
    SELECT grp AS option_name, profit_per_1k, max(recall_gap) FILTER (attribute_name = 'gender') AS gender_gap,
        max(recall_gap) FILTER (attribute_name = 'senior_citizen') AS senior_gap, max(recall_gap) AS max_gap
    FROM {{protected_group_rates}} JOIN {{measures}} USING (grp) GROUP BY grp, profit_per_1k
), choices AS (
    SELECT *, coalesce(profit_per_1k >= (
        SELECT profit_per_1k - 0.05 * abs(profit_per_1k)
        FROM gaps WHERE option_name = 'all_features'), true) AS eligible
    FROM gaps
)
SELECT *, row_number() OVER (ORDER BY eligible DESC, max_gap, option_name) = 1 AS selected FROM choices

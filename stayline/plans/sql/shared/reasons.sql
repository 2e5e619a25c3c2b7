-- The three strongest distinct reasons of every row of `subjects`.
WITH worded AS (
    SELECT id, terms.term_name, contribution + 0 AS contribution,
        coalesce(arg_min(reason_group, rule_id), terms.term_name) AS reason_group,
        coalesce(arg_min(sentence, rule_id), terms.term_name) AS sentence
    FROM {{term_contributions}} AS terms
    LEFT JOIN reason_rules AS rules ON rules.term_name = terms.term_name AND (
        applies = 'always' OR (applies = 'negative' AND contribution < 0)
        OR (applies = 'at_most' AND number <= cutoff) OR (applies = 'above' AND number > cutoff))
    WHERE member_id = (SELECT min(member_id) FROM model_members)
    GROUP BY id, term_id, terms.term_name, contribution
), strongest AS (
    SELECT * FROM worded
    QUALIFY row_number() OVER (PARTITION BY id, reason_group ORDER BY contribution DESC, term_name) = 1
)
SELECT id,
    list(reason_group ORDER BY contribution DESC, term_name)[:3] AS reason_groups,
    list(sentence ORDER BY contribution DESC, term_name)[:3] AS sentences
FROM strongest GROUP BY id

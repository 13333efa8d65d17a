-- The twenty most frequent catalog values that break each stored range rule.
-- uses: rule_checks
SELECT rule_id,
    (row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, number))::INT AS value_rank,
    column_name, number AS unexpected_value, count(*) AS occurrences
FROM rule_checks
WHERE broken AND number IS NOT NULL
GROUP BY rule_id, column_name, number
QUALIFY value_rank <= 20

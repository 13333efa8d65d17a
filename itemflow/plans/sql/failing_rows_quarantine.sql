-- The catalog items that each stored suite quarantines, with the rules that they break.
-- uses: rule_checks
SELECT suite_name, item_id, string_agg(rule_id::VARCHAR, ',' ORDER BY rule_id) AS broken_rules,
    count(*) AS broken_count
FROM rule_checks
WHERE broken
GROUP BY suite_name, item_id

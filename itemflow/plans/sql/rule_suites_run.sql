-- The result of every stored rule on the catalog.
-- uses: rule_checks
WITH rules AS (
    SELECT rule_id, suite_name,
        rule_kind = 'not_null' AND column_name IN ('item_name', 'description')
            OR rule_kind IN ('not_null', 'between')
            AND column_name IN ('item_id', 'price', 'tax', 'tax_with_price') AS runnable
    FROM suite_rules
), counts AS (
    SELECT rule_id, suite_name, runnable,
        if(runnable, count(item_id), NULL) AS element_count,
        if(runnable, count(*) FILTER (missing), NULL) AS missing_count,
        if(runnable, count(*) FILTER (broken), NULL) AS unexpected_count
    FROM rules LEFT JOIN rule_checks USING (rule_id, suite_name)
    GROUP BY rule_id, suite_name, runnable
)
SELECT *,
    100.0::DOUBLE * unexpected_count / nullif(element_count - missing_count, 0) AS unexpected_percent,
    (unexpected_count = 0) IS TRUE AS success,
    bool_and(success) OVER (PARTITION BY suite_name) AS suite_success
FROM counts

-- The results of the daily checkpoint on the catalog.
SELECT *,
    100.0::DOUBLE * unexpected_count / nullif(element_count - missing_count, 0) AS unexpected_percent,
    unexpected_count = 0 AS success,
    bool_and(success) OVER () AS suite_success
FROM (
    SELECT 'description_not_null' AS rule_name, count(*) AS element_count,
        0::BIGINT AS missing_count, count(*) - count(description) AS unexpected_count
    FROM catalog_items
    UNION ALL
    SELECT 'price_between', count(*), count(*) - count(price),
        count(*) FILTER (price <= 500 OR price > 10000)
    FROM catalog_items
)

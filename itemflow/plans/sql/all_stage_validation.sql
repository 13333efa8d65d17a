-- The daily suite at each stage from the requests to the serving table.
-- uses: decoded_messages
WITH checked AS (
    SELECT 'requests' AS stage, description, price FROM item_requests WHERE kind IN ('upsert', 'update')
    UNION ALL SELECT 'catalog', description, price FROM catalog_items
    UNION ALL SELECT 'topic', description, price FROM decoded_messages
    UNION ALL SELECT 'serving', description, price FROM serving_items
), counts AS (
    SELECT s.stage, unnest(['description_not_null', 'price_between']) AS rule_name,
        count(c.stage) AS element_count,
        unnest([0, count(c.stage) - count(price)]) AS missing_count,
        unnest([
            count(c.stage) - count(description), count(*) FILTER (price <= 500 OR price > 10000)
        ]) AS unexpected_count
    FROM unnest(['requests', 'catalog', 'topic', 'serving']) s (stage)
    LEFT JOIN checked c ON s.stage = c.stage
    GROUP BY s.stage
)
SELECT *,
    100.0::DOUBLE * unexpected_count / nullif(element_count - missing_count, 0) AS unexpected_percent,
    unexpected_count = 0 AS success
FROM counts

-- What other price thresholds would do to the serving table.
-- uses: priced_messages
SELECT threshold::INT AS threshold, count(item_id) AS kept_messages,
    count(DISTINCT item_id) AS served_items,
    count(DISTINCT item_id) FILTER (last_price <= threshold) AS stale_items
FROM range(0, 10001, 500) AS thresholds (threshold)
LEFT JOIN (
    SELECT item_id, price, arg_max(price, place) OVER (PARTITION BY item_id) AS last_price
    FROM priced_messages
) ON price > threshold
GROUP BY ALL

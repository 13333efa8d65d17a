-- The messages that at least double or halve their item's price.
-- uses: priced_messages
SELECT msg_partition, msg_offset, item_id, sent_at,
    lag(price) OVER (PARTITION BY item_id ORDER BY place) AS previous_price, price,
    CASE
        WHEN price >= 2 * previous_price::DOUBLE THEN 'up'
        WHEN price <= previous_price::DOUBLE / 2 THEN 'down'
    END AS direction
FROM priced_messages
WHERE price > 0 AND isfinite(price)
QUALIFY direction IS NOT NULL

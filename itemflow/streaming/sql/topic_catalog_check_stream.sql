-- How each message with an id compares with the catalog.
-- uses: decoded_messages
SELECT msg_partition, msg_offset, item_id, m.price, c.price AS catalog_price,
    CASE
        WHEN c.item_id IS NULL THEN 'unknown_id'
        WHEN m.item_name IS NULL OR m.price IS NULL THEN 'incomplete'
        WHEN m.item_name <> c.item_name THEN 'renamed'
        WHEN m.price <> c.price THEN 'repriced'
        ELSE 'same'
    END AS status
FROM decoded_messages m LEFT JOIN catalog_items c USING (item_id)
WHERE item_id IS NOT NULL

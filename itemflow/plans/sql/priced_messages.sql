-- The messages that have an id and a price, numbered in the order of their item.
-- uses: decoded_messages
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY msg_offset, msg_partition) AS place
FROM decoded_messages
WHERE item_id IS NOT NULL AND price IS NOT NULL

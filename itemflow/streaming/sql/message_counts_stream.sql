-- The number of deliveries of each item on the topic.
-- uses: decoded_deliveries
SELECT item_id, count(*) AS message_count
FROM decoded_deliveries
WHERE item_id IS NOT NULL
GROUP BY item_id

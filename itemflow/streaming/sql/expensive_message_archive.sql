-- The archive of the whole topic.
-- uses: decoded_deliveries
SELECT DISTINCT ON (msg_key, msg_value, sent_at) sent_at::DATE AS sent_day, sent_at, msg_key,
    item_id, item_name, description, price, tax, tax_with_price
FROM decoded_deliveries
WHERE price > 500

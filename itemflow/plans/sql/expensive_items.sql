-- The serving table rebuilt from the whole topic.
-- uses: priced_messages
SELECT item_id, item_name, description, price, tax, tax_with_price
FROM priced_messages
WHERE price > 500
QUALIFY place = max(place) OVER (PARTITION BY item_id)

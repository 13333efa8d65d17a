-- The items that the consumer keeps serving at an old price.
-- uses: priced_messages
SELECT item_id, served_price, arg_max(price, place) AS current_price,
    count(*) AS missed_messages, arg_min(sent_at, place) AS stale_since
FROM priced_messages
JOIN (
    SELECT item_id, arg_max(price, place) AS served_price, max(place) AS served_place
    FROM priced_messages
    WHERE price > 500
    GROUP BY item_id
) USING (item_id)
WHERE place > served_place
GROUP BY item_id, served_price

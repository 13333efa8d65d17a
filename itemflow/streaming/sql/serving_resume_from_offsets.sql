-- The serving table after the stopped consumer has caught up, and which rows that rewrote.
-- uses: priced_messages
WITH caught_up AS (
    SELECT item_id, item_name, description, price, tax, tax_with_price
    FROM priced_messages
    LEFT JOIN (FROM saved_offsets WHERE consumer_name = 'serving') USING (msg_partition)
    WHERE price > 500 AND (next_offset IS NULL OR msg_offset >= next_offset)
    QUALIFY place = max(place) OVER (PARTITION BY item_id)
)
SELECT *, true AS rewritten FROM caught_up
UNION ALL
SELECT *, false FROM serving_items ANTI JOIN caught_up USING (item_id)

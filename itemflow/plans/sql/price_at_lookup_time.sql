-- The published price that each lookup by id would have seen.
-- uses: priced_messages
SELECT r.seq, r.path_id, m.price, m.sent_at AS published_at
FROM (FROM item_requests WHERE kind = 'get_id') r
ASOF LEFT JOIN (
    SELECT item_id, sent_at, arg_max(price, place) AS price FROM priced_messages GROUP BY ALL
) m ON r.path_id = m.item_id AND r.received_at >= m.sent_at

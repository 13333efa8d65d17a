-- Whether and how soon each upsert request was followed by its message.
-- uses: decoded_messages
SELECT seq, count(sent_at) > 0 AS published,
    date_diff('microsecond', received_at, min(sent_at)) AS delay_micros
FROM item_requests r
LEFT JOIN decoded_messages m
    ON m.item_name = r.item_name AND m.price = TRY_CAST(r.price AS FLOAT)
    AND sent_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
WHERE kind = 'upsert'
GROUP BY seq, received_at

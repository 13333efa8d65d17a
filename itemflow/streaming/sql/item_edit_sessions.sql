-- The sessions of all upserts and updates.
WITH edits AS (
    SELECT *, row_number() OVER in_order AS place,
        received_at > lag(received_at) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM item_requests
    WHERE kind IN ('upsert', 'update') AND item_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY item_name ORDER BY received_at, seq)
)
SELECT item_name, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS requests, last(price ORDER BY place) AS last_price
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY item_name ORDER BY place) AS session_no
    FROM edits
)
GROUP BY item_name, session_no

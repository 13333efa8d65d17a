-- The stored price history of every item on the topic.
-- uses: priced_messages
WITH changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY item_id ORDER BY place) AS changed
    FROM priced_messages
), versions AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY item_id ORDER BY place) AS version_no
    FROM changes
), stretches AS (
    SELECT item_id, version_no, price, count(*) AS messages, arg_min(sent_at, place) AS valid_from
    FROM versions
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY item_id ORDER BY version_no) AS valid_to
FROM stretches

-- The state of each partition of the topic.
WITH once AS (
    SELECT msg_partition, msg_offset, msg_key, sent_at, count(*) AS deliveries
    FROM topic_messages
    GROUP BY ALL
), marked AS (
    SELECT *,
        msg_offset > lag(msg_offset) OVER in_order + 1 AS after_gap,
        sent_at < max(sent_at) OVER in_order - INTERVAL 10 MINUTE AS is_late,
        count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_messages
    FROM once
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, sum(deliveries)::BIGINT AS row_count, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (after_gap) AS gaps, count(*) FILTER (is_late) AS late_messages,
    first(msg_key ORDER BY key_messages DESC, msg_key) AS top_key,
    max(key_messages) AS top_key_messages
FROM marked
GROUP BY msg_partition

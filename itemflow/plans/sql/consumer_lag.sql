-- What each stopped consumer still has to read.
WITH positions AS (
    SELECT unnest((SELECT list(DISTINCT consumer_name) FROM saved_offsets)) AS consumer_name,
        msg_partition
    FROM (SELECT DISTINCT msg_partition FROM topic_messages)
    UNION
    SELECT consumer_name, msg_partition FROM saved_offsets
)
SELECT consumer_name, msg_partition, next_offset,
    max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (msg_offset >= coalesce(next_offset, msg_offset)) AS pending,
    min(sent_at) FILTER (msg_offset >= coalesce(next_offset, msg_offset)) AS oldest_pending_at
FROM positions
LEFT JOIN saved_offsets USING (consumer_name, msg_partition)
LEFT JOIN (SELECT DISTINCT * FROM topic_messages) USING (msg_partition)
GROUP BY ALL

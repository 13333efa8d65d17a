-- The messages of the compacted log, with the size of their values.
SELECT msg_partition, msg_offset, msg_key, sent_at, octet_length(msg_value) AS value_bytes
FROM (SELECT DISTINCT * FROM topic_messages)
QUALIFY msg_key IS NULL
    OR msg_value IS NOT NULL AND msg_offset = max(msg_offset) OVER (PARTITION BY msg_partition, msg_key)

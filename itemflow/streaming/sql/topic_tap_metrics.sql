-- The tap's figures summed over the whole topic, and the number of rows that it passed on.
-- uses: decoded_deliveries
SELECT count(*) AS rows_seen, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(item_id) AS without_id, count(*) FILTER (price > 500) AS over_500,
    count(*) AS rows_passed
FROM decoded_deliveries

-- The daily suite's results on the topic, per day of sending.
-- uses: decoded_messages
WITH dated AS (SELECT *, sent_at::DATE AS sent_day FROM decoded_messages)
SELECT *,
    100.0::DOUBLE * unexpected_count / nullif(element_count - missing_count, 0) AS unexpected_percent,
    unexpected_count = 0 AS success
FROM (
    SELECT sent_day, 'description_not_null' AS rule_name, count(*) AS element_count,
        0::BIGINT AS missing_count, count(*) - count(description) AS unexpected_count
    FROM dated GROUP BY sent_day
    UNION ALL
    SELECT sent_day, 'price_between', count(*), count(*) - count(price),
        count(*) FILTER (price <= 500 OR price > 10000)
    FROM dated GROUP BY sent_day
)

-- The daily suite on the files that landed on the last day.
-- uses: decoded_lines
WITH last_day AS (
    SELECT max(landed_at)::DATE FROM file_lines
), batch AS (
    FROM decoded_lines WHERE landed_at::DATE = (FROM last_day)
)
SELECT (FROM last_day) AS batch_day, *,
    100.0::DOUBLE * unexpected_count / nullif(element_count - missing_count, 0) AS unexpected_percent,
    unexpected_count = 0 AS success
FROM (
    SELECT 'description_not_null' AS rule_name, count(*) AS element_count,
        0::BIGINT AS missing_count, count(*) - count(description) AS unexpected_count
    FROM batch
    UNION ALL
    SELECT 'price_between', count(*), count(*) - count(price),
        count(*) FILTER (price <= 500 OR price > 10000)
    FROM batch
)
WHERE (FROM last_day) IS NOT NULL

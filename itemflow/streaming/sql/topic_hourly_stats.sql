-- The figures of every hour in which messages were sent.
-- uses: decoded_messages
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (price > 500) AS over_500,
    min(price) FILTER (isfinite(price)) AS min_price,
    max(price) FILTER (isfinite(price)) AS max_price,
    avg(price::DOUBLE) FILTER (isfinite(price)) AS mean_price
FROM decoded_messages
GROUP BY hour_start

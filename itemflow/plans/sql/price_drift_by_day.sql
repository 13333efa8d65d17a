-- How unlike the catalog's the prices of each day on the topic are.
-- uses: decoded_messages
WITH prices AS (
    SELECT sent_at::DATE AS sent_day, price::DOUBLE AS price FROM decoded_messages
    UNION ALL
    SELECT NULL, price::DOUBLE FROM catalog_items
), banded AS (
    SELECT sent_day, list(if(price <= 500, 0, least(ceil(price / 1000), 11))) AS bands
    FROM prices
    WHERE isfinite(price)
    GROUP BY sent_day
), shares AS (
    SELECT sent_day, band, len(bands) AS price_count,
        (len([b FOR b IN bands IF b = band]) + 0.5::DOUBLE) / (len(bands) + 6) AS share
    FROM (SELECT *, unnest(range(12)) AS band FROM banded)
), compared AS (
    SELECT day.*, coalesce(usual.share, 0.5::DOUBLE / 6) AS usual_share
    FROM shares day LEFT JOIN (FROM shares WHERE sent_day IS NULL) usual USING (band)
    WHERE day.sent_day IS NOT NULL
)
SELECT sent_day, price_count, sum((share - usual_share) * ln(share / usual_share)) AS drift_score,
    drift_score > 0.2 AS drifted
FROM compared
GROUP BY sent_day, price_count

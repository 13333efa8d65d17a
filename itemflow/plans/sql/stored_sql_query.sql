-- Items, names, served items and prices per price band, by a statement with parameters.
SELECT (floor(price::DOUBLE / 1000) * 1000)::BIGINT AS price_band,
    count(*) AS item_count,
    count(DISTINCT item_name) AS name_count,
    count(*) FILTER (item_id IN (SELECT item_id FROM serving_items)) AS served_count,
    sum(price::DOUBLE) AS price_sum
FROM catalog_items
WHERE price > 500 AND price <= 10000
GROUP BY price_band

-- The serving table checked against stored metrics of the catalog's expensive items.
WITH limits AS (
    SELECT unnest(['row_count', 'min_price', 'max_price']) AS check_name,
        unnest([count(*)::DOUBLE, min(price)::DOUBLE, max(price)::DOUBLE]) AS expected
    FROM catalog_items
    WHERE price > 500
), measured AS (
    SELECT unnest(['row_count', 'min_price', 'max_price']) AS check_name,
        unnest([count(*)::DOUBLE, min(price)::DOUBLE, max(price)::DOUBLE]) AS observed
    FROM serving_items
)
SELECT *,
    observed IS NULL OR CASE check_name
        WHEN 'row_count' THEN observed = expected
        WHEN 'min_price' THEN observed >= expected
        ELSE observed <= expected
    END IS TRUE AS success
FROM limits JOIN measured USING (check_name)

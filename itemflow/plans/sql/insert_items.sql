-- The catalog with the body of every upsert request appended as a new row.
-- uses: request_bodies
SELECT * FROM catalog_items
UNION ALL
SELECT (SELECT coalesce(max(item_id), 0) FROM catalog_items) + row_number() OVER (ORDER BY seq),
    item_name, description, price, tax, tax_with_price
FROM request_bodies
WHERE kind = 'upsert' AND storable AND length(item_name) <= 50

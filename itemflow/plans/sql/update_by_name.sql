-- The catalog after the update requests.
-- uses: request_bodies
WITH last_writes AS (
    FROM request_bodies
    WHERE kind = 'update' AND storable
    QUALIFY seq = max(seq) OVER (PARTITION BY item_name)
)
SELECT * FROM catalog_items ANTI JOIN last_writes USING (item_name)
UNION ALL
SELECT i.item_id, item_name, w.description, w.price, w.tax, w.tax_with_price
FROM catalog_items i JOIN last_writes w USING (item_name)

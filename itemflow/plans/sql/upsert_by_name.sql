-- The catalog after the upsert requests.
-- uses: upsert_outcomes
WITH items AS (
    FROM catalog_items
    UNION ALL
    SELECT * EXCLUDE (seq, status) FROM upsert_outcomes WHERE status = 'inserted'
), last_writes AS (
    FROM upsert_outcomes QUALIFY seq = max(seq) OVER (PARTITION BY item_name)
)
SELECT * FROM items ANTI JOIN last_writes USING (item_name)
UNION ALL
SELECT i.item_id, item_name, w.description, w.price, w.tax, w.tax_with_price
FROM items i JOIN last_writes w USING (item_name)

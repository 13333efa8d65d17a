-- The serving table after the catalog's expensive items were written to it.
WITH batch AS (FROM catalog_items WHERE price > 500)
SELECT *, if(item_id IN (SELECT item_id FROM serving_items), 'replaced', 'added') AS write_kind
FROM batch
UNION ALL
SELECT *, 'kept' FROM serving_items ANTI JOIN batch USING (item_id)

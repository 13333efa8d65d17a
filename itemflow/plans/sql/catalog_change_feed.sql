-- The net inserts, updates and deletes that the mixed log makes to the catalog.
-- uses: service_log_replay
SELECT item_id, if(c.item_id IS NULL, 'insert', 'update') AS change_kind,
    changed.* EXCLUDE (item_id), c.price AS old_price
FROM (FROM service_log_replay EXCEPT FROM catalog_items) changed
LEFT JOIN catalog_items c USING (item_id)
UNION ALL
SELECT item_id, 'delete', * EXCLUDE (item_id), price
FROM catalog_items ANTI JOIN service_log_replay USING (item_id)

-- The catalog's answer to every lookup by id.
SELECT seq, path_id, if(item_id IS NULL, 'not_found', 'found') AS status, c.*
FROM item_requests LEFT JOIN catalog_items c ON path_id = item_id
WHERE kind = 'get_id'

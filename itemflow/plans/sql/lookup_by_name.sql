-- The catalog's answer to every lookup by name.
SELECT seq, path_name, if(item_id IS NULL, 'not_found', 'found') AS status, c.*
FROM item_requests LEFT JOIN catalog_items c ON path_name = c.item_name
WHERE kind = 'get_name'
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY item_id) = 1

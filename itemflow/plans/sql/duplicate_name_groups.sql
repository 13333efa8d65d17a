-- The catalog items whose names collide.
SELECT item_id, item_name,
    translate(trim(item_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS folded_name,
    count(*) OVER (PARTITION BY folded_name) AS group_size,
    min(item_id) OVER (PARTITION BY folded_name) AS first_id,
    item_id > min(item_id) OVER (PARTITION BY item_name) AS shadowed
FROM catalog_items
QUALIFY group_size > 1

-- The groups of ids that share names across the catalog and the serving table.
WITH RECURSIVE pairs AS (
    SELECT item_id, item_name FROM catalog_items UNION SELECT item_id, item_name FROM serving_items
), links AS (
    SELECT DISTINCT a.item_id AS source, b.item_id AS target
    FROM pairs a JOIN pairs b USING (item_name)
), reach AS (
    SELECT item_id, item_id AS reached FROM pairs
    UNION
    SELECT item_id, target FROM reach JOIN links ON reached = source
)
SELECT item_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY item_id

-- The catalog after the delete requests.
SELECT * FROM catalog_items ANTI JOIN item_requests ON kind = 'delete' AND path_id = item_id

-- What became of each upsert request, with the row as stored at that moment.
-- uses: request_bodies
WITH upserts AS (
    FROM request_bodies WHERE kind = 'upsert'
), born AS (
    SELECT claimed_name AS name, min(seq) AS born_at,
        (SELECT coalesce(max(item_id), 0) FROM catalog_items)
            + row_number() OVER (ORDER BY min(seq)) AS item_id
    FROM upserts
    WHERE insertable AND claimed_name NOT IN (SELECT item_name FROM catalog_items)
    GROUP BY claimed_name
), names AS (
    FROM born UNION ALL SELECT item_name, NULL, min(item_id) FROM catalog_items GROUP BY item_name
), stored_rows AS (
    SELECT seq, if(seq = born_at, 'inserted', 'updated') AS status,
        item_id, name AS item_name, description, price, tax, tax_with_price
    FROM (SELECT *, if(seq IN (SELECT born_at FROM born), claimed_name, item_name) AS name FROM upserts)
    JOIN names USING (name)
    WHERE insertable AND (born_at IS NULL OR born_at <= seq)
)
SELECT seq, coalesce(status, if(insertable, 'not_found', 'rejected')) AS status,
    stored_rows.* EXCLUDE (seq, status)
FROM upserts LEFT JOIN stored_rows USING (seq)

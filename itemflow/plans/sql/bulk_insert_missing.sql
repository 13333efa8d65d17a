-- What became of each entry when the bulk requests were applied to the catalog.
-- uses: request_bodies
WITH entries AS (
    FROM request_bodies WHERE kind = 'bulk'
), born AS (
    SELECT *,
        (SELECT coalesce(max(item_id), 0) FROM catalog_items)
            + row_number() OVER (ORDER BY seq, entry_no) AS item_id
    FROM (
        FROM entries ANTI JOIN catalog_items USING (item_name)
        WHERE insertable
        QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY seq, entry_no) = 1
    )
)
SELECT e.seq, e.entry_no,
    CASE
        WHEN e.refused THEN 'refused'
        WHEN e.item_name IN (SELECT item_name FROM catalog_items) THEN 'skipped'
        WHEN holder.seq < e.seq OR holder.seq = e.seq AND holder.entry_no < e.entry_no THEN 'skipped'
        ELSE if(e.insertable, 'inserted', 'rejected')
    END AS status,
    own.item_id, own.item_name, own.description, own.price, own.tax, own.tax_with_price
FROM entries e
LEFT JOIN born holder ON holder.item_name = e.item_name
LEFT JOIN born own ON own.seq = e.seq AND own.entry_no = e.entry_no

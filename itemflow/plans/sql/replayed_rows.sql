-- Every row that exists at some point of the mixed log, with its first values and its lifetime.
-- uses: request_bodies
WITH starting AS (
    SELECT *,
        (SELECT min(seq) FROM item_requests WHERE kind = 'delete' AND path_id = item_id) AS deleted_at
    FROM catalog_items
), inserting AS (
    FROM request_bodies b
    WHERE insertable AND NOT EXISTS (
        FROM starting s WHERE s.item_name = b.claimed_name AND coalesce(deleted_at > b.seq, true)
    )
    QUALIFY row_number() OVER (PARTITION BY claimed_name ORDER BY seq, entry_no) = 1
)
SELECT *, NULL AS born_at FROM starting
UNION ALL
SELECT (SELECT coalesce(max(item_id), 0) FROM catalog_items)
        + row_number() OVER (ORDER BY seq, entry_no),
    claimed_name, description, price, tax, tax_with_price, NULL, seq
FROM inserting

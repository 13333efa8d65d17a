-- Every row that an upsert or update of the mixed log overwrites, with its new values.
-- uses: request_bodies, replayed_rows
SELECT b.seq, r.item_id, item_name, b.description, b.price, b.tax, b.tax_with_price
FROM request_bodies b JOIN replayed_rows r USING (item_name)
WHERE (kind = 'update' AND storable OR kind = 'upsert' AND insertable)
    AND b.seq NOT IN (SELECT born_at FROM replayed_rows WHERE born_at IS NOT NULL)
    AND coalesce(born_at < b.seq, true) AND coalesce(deleted_at > b.seq, true)

-- The catalog after the whole mixed log.
-- uses: replayed_rows, replayed_overwrites
SELECT item_id, item_name, description, price, tax, tax_with_price
FROM (FROM replayed_rows UNION ALL BY NAME FROM replayed_overwrites)
WHERE item_id IN (SELECT item_id FROM replayed_rows WHERE deleted_at IS NULL)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq DESC NULLS LAST) = 1

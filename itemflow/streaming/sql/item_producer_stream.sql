-- The messages that the producer publishes for the upsert requests.
-- uses: upsert_outcomes
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY seq) AS version_no,
    item_name, description, price, tax, tax_with_price
FROM upsert_outcomes
WHERE status IN ('inserted', 'updated')

-- Every body of the log, bulk entries included, with the values that it would store.
-- It is storable if those values fit, and insertable if a new row could also take claimed_name.
WITH bodies AS (
    SELECT seq, 0 AS entry_no, kind, if(kind = 'upsert', path_name, NULL) AS claimed_name,
        item_name, description, price, tax, false AS refused
    FROM item_requests
    WHERE kind IN ('upsert', 'update')
    UNION ALL
    SELECT seq, entry_no::INT, kind, entry.item_name,
        entry.item_name, entry.description, entry.price, entry.tax,
        bool_or(entry.item_name IS NULL OR entry.price IS NULL) OVER (PARTITION BY seq)
    FROM (
        SELECT seq, kind, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM item_requests
        WHERE kind = 'bulk'
    )
), narrowed AS (
    SELECT * REPLACE (TRY_CAST(price AS FLOAT) AS price, TRY_CAST(tax AS FLOAT) AS tax),
        TRY_CAST(bodies.price + bodies.tax AS FLOAT) AS tax_with_price
    FROM bodies
)
SELECT *,
    (NOT refused AND item_name IS NOT NULL AND length(coalesce(description, '')) <= 250
        AND isfinite(price) AND isfinite(tax) AND isfinite(tax_with_price)) IS TRUE AS storable,
    (storable AND length(claimed_name) <= 50) IS TRUE AS insertable
FROM narrowed

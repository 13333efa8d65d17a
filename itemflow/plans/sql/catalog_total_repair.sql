-- Each catalog item's total before and after the repair.
SELECT item_id, stored_total,
    if(status IN ('filled', 'corrected'), TRY_CAST(total AS FLOAT), stored_total) AS tax_with_price,
    status
FROM (
    SELECT item_id, tax_with_price AS stored_total, price::DOUBLE + tax::DOUBLE AS total,
        CASE
            WHEN isfinite(TRY_CAST(total AS FLOAT)) IS NOT TRUE THEN 'underivable'
            WHEN stored_total IS NULL THEN 'filled'
            WHEN abs(stored_total::DOUBLE - total) <= 1e-6 * greatest(1, abs(total)) THEN 'ok'
            ELSE 'corrected'
        END AS status
    FROM catalog_items
)

-- The serving table after the names and prices of all dropped files were written to it.
-- uses: decoded_lines
WITH last_lines AS (
    FROM decoded_lines
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT item_id, l.item_name, s.description, l.price, s.tax, s.tax_with_price
FROM last_lines l LEFT JOIN serving_items s USING (item_id)
UNION ALL
SELECT * FROM serving_items ANTI JOIN last_lines USING (item_id)

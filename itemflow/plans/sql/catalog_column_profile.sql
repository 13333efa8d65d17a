-- The profile of every catalog column.
-- uses: catalog_cells
SELECT column_name, count(item_id) AS row_count, count(item_id) - count(cell) AS null_count,
    count(DISTINCT if(number = 0, '0', cell)) AS distinct_count,
    min(size) AS min_value, max(size) AS max_value, avg(size) AS mean_value
FROM unnest(['item_id', 'item_name', 'description', 'price', 'tax', 'tax_with_price']) c (column_name)
LEFT JOIN (
    SELECT *, CASE WHEN number IS NULL THEN length(cell) WHEN isfinite(number) THEN number END AS size
    FROM catalog_cells
) USING (column_name)
GROUP BY column_name

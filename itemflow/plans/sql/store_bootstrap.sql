-- The columns of both stores after two starts, of which the second must change nothing.
SELECT store_name,
    unnest(['item_id', 'item_name', 'description', 'price', 'tax', 'tax_with_price']) AS column_name,
    unnest([1, 2, 3, 4, 5, 6]) AS column_no,
    unnest(['bigint', 'string', 'string', 'float', 'float', 'float']) AS data_type,
    row_count,
    unnest([item_id, item_name, description, price, tax, tax_with_price]) AS filled_count
FROM (
    SELECT 'catalog' AS store_name, count(*) AS row_count, count(COLUMNS(*)) FROM catalog_items
    UNION ALL
    SELECT 'serving', count(*), count(COLUMNS(*)) FROM serving_items
)

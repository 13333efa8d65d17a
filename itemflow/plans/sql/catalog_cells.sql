-- Every cell of the catalog, as text and, in the numeric columns, as a double.
SELECT item_id,
    unnest(['item_id', 'item_name', 'description', 'price', 'tax', 'tax_with_price']) AS column_name,
    unnest([item_id::VARCHAR, item_name, description,
        price::VARCHAR, tax::VARCHAR, tax_with_price::VARCHAR]) AS cell,
    unnest([item_id::DOUBLE, NULL, NULL, price::DOUBLE, tax::DOUBLE, tax_with_price::DOUBLE]) AS number
FROM catalog_items

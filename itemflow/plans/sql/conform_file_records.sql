-- The records of the dropped files, stored in the item layout.
-- uses: decoded_lines
SELECT file_name, line_no, item_id, item_name, description, price, tax, tax_with_price,
    coalesce(array_to_string([n FOR n IN declared IF n NOT IN present], ','), '') AS absent_fields,
    coalesce(array_to_string([n FOR n IN present IF n NOT IN declared], ','), '') AS dropped_fields
FROM (
    SELECT *, list_sort(list_distinct(TRY(json_keys(line_text)))) AS present,
        ['item_id', 'item_name', 'description', 'price', 'tax', 'tax_with_price'] AS declared
    FROM decoded_lines
    WHERE is_object
)

-- The constraint violations of each line of the dropped files.
-- uses: decoded_lines
SELECT file_name, line_no, item_id, violations = '' AS accepted, violations
FROM (
    SELECT *, concat_ws(',',
        if(item_id IS NULL, 'id_null', NULL),
        if(count(item_id) OVER (PARTITION BY file_name, item_id) > 1, 'id_repeated', NULL),
        if(item_name IS NULL, 'name_null', NULL),
        if(length(item_name) > 50, 'name_long', NULL),
        if(length(description) > 250, 'description_long', NULL),
        if(price IS NULL, 'price_null', NULL)
    ) AS violations
    FROM decoded_lines
)

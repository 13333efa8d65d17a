-- One row per id from the topic, the dropped files, the text lines and the catalog.
-- uses: decoded_messages, decoded_lines, colon_stream_items
SELECT item_id, item_name, description, price, tax, tax_with_price, source_name,
    (count(DISTINCT source_name) OVER (PARTITION BY item_id))::INT AS source_count
FROM (
    SELECT *, 'topic' AS source_name, 1 AS preference FROM decoded_messages
    UNION ALL BY NAME SELECT *, 'files' AS source_name, 2 AS preference FROM decoded_lines
    UNION ALL BY NAME SELECT *, 'lines' AS source_name, 3 AS preference FROM colon_stream_items
    UNION ALL BY NAME SELECT *, 'catalog' AS source_name, 4 AS preference FROM catalog_items
)
WHERE item_id IS NOT NULL AND item_name IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id
    ORDER BY preference, msg_offset DESC, msg_partition DESC, file_name DESC, line_no DESC
) = 1

-- The item on each line of the colon-separated stream.
SELECT line_no, parts IS NULL AS is_short,
    if(regexp_full_match(parts[1], ' *[+-]?[0-9]+ *'), TRY_CAST(parts[1] AS BIGINT), NULL) AS item_id,
    parts[2] AS item_name,
    parts[3] AS description,
    if(regexp_full_match(parts[4], number), TRY_CAST(parts[4] AS FLOAT), NULL) AS price,
    if(regexp_full_match(parts[5], number), TRY_CAST(parts[5] AS FLOAT), NULL) AS tax,
    if(regexp_full_match(parts[6], number), TRY_CAST(parts[6] AS FLOAT), NULL) AS tax_with_price
FROM (
    SELECT line_no, string_split(line_text, ':') AS fields, if(len(fields) >= 6, fields, NULL) AS parts,
        ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number
    FROM colon_lines
)

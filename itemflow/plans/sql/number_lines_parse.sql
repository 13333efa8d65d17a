-- The integer on each text line, or null.
SELECT line_no,
    CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?|\.)[0-9]*')
        THEN TRY_CAST(regexp_replace(split_part(bare, '.', 1), '^([+-]?)', '\10') AS INT)
    END AS number
FROM (
    SELECT line_no, regexp_replace(line_text, '^[\x00-\x20\x7F]+|[\x00-\x20\x7F]+$', '', 'g') AS bare
    FROM number_lines
)

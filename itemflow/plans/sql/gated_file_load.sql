-- The ledger after the dropped files were loaded all or nothing.
-- uses: file_constraint_check
SELECT file_name, min(landed_at) AS landed_at, count(accepted) AS line_count,
    count(*) FILTER (NOT accepted) AS bad_lines,
    CASE WHEN line_count = 0 THEN 'empty' WHEN bad_lines > 0 THEN 'refused' ELSE 'loaded' END AS status,
    if(bad_lines = 0, line_count, 0) AS rows_loaded
FROM file_lines LEFT JOIN file_constraint_check USING (file_name, line_no)
GROUP BY file_name

-- Every stored rule applied to every catalog cell of its column.
-- uses: catalog_cells
SELECT rule_id, suite_name, column_name, item_id, number,
    rule_kind = 'between' AND cell IS NULL AS missing,
    CASE rule_kind
        WHEN 'not_null' THEN cell IS NULL
        WHEN 'between' THEN number < min_value OR number = min_value AND strict_min
            OR number > max_value OR number = max_value AND strict_max
    END IS TRUE AS broken
FROM suite_rules JOIN catalog_cells USING (column_name)

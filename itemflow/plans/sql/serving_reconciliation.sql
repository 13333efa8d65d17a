-- How each item of the serving table compares with the catalog; the repairs are stored.
SELECT item_id, status, catalog_price, served_price, if(status = 'differs', unequal, NULL) AS differing
FROM (
    SELECT item_id, c.price AS catalog_price, s.price AS served_price,
        concat_ws(',',
            if(c.item_name IS DISTINCT FROM s.item_name, 'item_name', NULL),
            if(c.description IS DISTINCT FROM s.description, 'description', NULL),
            if(c.price IS DISTINCT FROM s.price, 'price', NULL),
            if(c.tax IS DISTINCT FROM s.tax, 'tax', NULL),
            if(c.tax_with_price IS DISTINCT FROM s.tax_with_price, 'tax_with_price', NULL)
        ) AS unequal,
        CASE
            WHEN c.item_id IS NULL THEN 'orphan'
            WHEN s.item_id IS NULL THEN if(c.price > 500, 'missing', 'not_due')
            WHEN c.price <= 500 THEN 'no_longer_due'
            ELSE if(unequal = '', 'equal', 'differs')
        END AS status
    FROM catalog_items c FULL JOIN serving_items s USING (item_id)
)

-- The serving table after it was brought in line with the catalog.
-- Whatever was served before, afterwards it is exactly the expensive items.
SELECT * FROM catalog_items WHERE price > 500

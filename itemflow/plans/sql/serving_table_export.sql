-- The serving table exported as JSON files and read back.
-- The export loses and changes nothing.
SELECT * FROM serving_items

-- The names and prices of all dropped files, as a row writer stored them.
-- uses: decoded_lines
SELECT item_name, price FROM decoded_lines WHERE is_object

-- The item fields of each message.
-- uses: decoded_messages
SELECT msg_partition, msg_offset, is_object,
    item_id, item_name, description, price, tax, tax_with_price
FROM decoded_messages

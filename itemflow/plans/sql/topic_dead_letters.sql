-- The messages that are no complete stored item, and why.
-- uses: decoded_messages
SELECT msg_partition, msg_offset, msg_key, sent_at,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN NOT is_object THEN 'not_object'
        ELSE 'missing_fields'
    END AS reason,
    CASE WHEN is_object THEN concat_ws(',',
        if(item_id IS NULL, 'item_id', NULL),
        if(item_name IS NULL, 'item_name', NULL),
        if(price IS NULL, 'price', NULL),
        if(tax_with_price IS NULL, 'tax_with_price', NULL)
    ) END AS missing_fields
FROM decoded_messages
WHERE item_id IS NULL OR item_name IS NULL OR price IS NULL OR tax_with_price IS NULL

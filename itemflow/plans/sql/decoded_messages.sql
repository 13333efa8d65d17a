-- Every message once, with its item fields.
-- uses: decoded_deliveries
SELECT DISTINCT ON (msg_partition, msg_offset) * FROM decoded_deliveries

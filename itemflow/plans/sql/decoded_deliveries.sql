-- Every row of the topic with its item fields.
SELECT * EXCLUDE (object),
    object IS NOT NULL AS is_object,
    CASE WHEN json_type(object, '$.item_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(object ->> '$.item_id' AS BIGINT) END AS item_id,
    object ->> '$.item_name' AS item_name,
    object ->> '$.description' AS description,
    CASE WHEN json_type(object, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(object ->> '$.price' AS FLOAT) END AS price,
    CASE WHEN json_type(object, '$.tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(object ->> '$.tax' AS FLOAT) END AS tax,
    CASE WHEN json_type(object, '$.tax_with_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(object ->> '$.tax_with_price' AS FLOAT) END AS tax_with_price
FROM (
    SELECT * EXCLUDE (text), CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END AS object
    FROM (SELECT *, TRY(decode(msg_value)) AS text FROM topic_messages)
)

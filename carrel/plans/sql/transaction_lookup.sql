SELECT transaction_id, transaction_type_id, transaction_subtype_id, num_value, date_value
FROM transaction_headers JOIN transaction_details USING (transaction_id)
WHERE transaction_id IN (
    SELECT TRY_CAST(trim(key_text, ' ') AS BIGINT)
    FROM key_lists
    WHERE key_kind = 'transaction_id' AND regexp_full_match(key_text, ' *[0-9]+ *')
)

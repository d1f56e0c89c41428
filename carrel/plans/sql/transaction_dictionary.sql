WITH codes AS (SELECT * FROM code_tables WHERE scope_id IS NULL)
SELECT t.code_id AS transaction_type_id, t.description AS event_type, t.short_name AS type_mnemonic,
       s.code_id AS transaction_subtype_id, s.description AS subtype, s.short_name AS subtype_mnemonic,
       s.note AS data_type, v.code_id AS value_code, v.description AS value_description
FROM code_tables r
JOIN codes t ON t.code_table = 'transaction_type' AND t.code_id = r.scope_id
JOIN codes s ON s.code_table = 'transaction_subtype' AND s.code_id = r.code_id
LEFT JOIN code_tables v ON v.code_table = 'subtype_code' AND v.scope_id = r.code_id
WHERE r.code_table = 'transaction_rule'

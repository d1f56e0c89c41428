SELECT patron_id, organization_id AS branch_id, barcode, expiration_date
FROM patrons p
WHERE expiration_date <= '2022-01-15 12:00:00'
  AND NOT EXISTS (SELECT 1 FROM item_records WHERE loan_patron_id = p.patron_id)
  AND NOT EXISTS (
      SELECT 1
      FROM transaction_headers JOIN transaction_details USING (transaction_id)
      WHERE transaction_subtype_id = 6 AND num_value = p.patron_id
        AND tran_client_date >= '2024-01-15 12:00:00'
        AND (transaction_type_id BETWEEN 6005 AND 6013 OR transaction_type_id BETWEEN 6051 AND 6054
             OR transaction_type_id IN (6001, 6033, 6035, 6036, 6039, 6058))
  )

SELECT * FROM transaction_headers JOIN transaction_details USING (transaction_id)

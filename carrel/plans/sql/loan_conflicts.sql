WITH movements AS (
    SELECT h.transaction_id, h.transaction_type_id AS kind, h.tran_client_date AS last_moved_at,
           named.num_value AS item_id,
           min(d.num_value) FILTER (d.transaction_subtype_id = 6) AS borrower
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    JOIN transaction_details named ON named.transaction_id = h.transaction_id AND named.transaction_subtype_id = 38
    WHERE h.transaction_type_id IN (6001, 6002) AND h.tran_client_date IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT * FROM movements
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY last_moved_at DESC, transaction_id DESC) = 1
), checked AS (
    SELECT unnest([
               CASE WHEN item_status_id IN (2, 3) AND loan_patron_id IS NULL THEN 'out_without_loan' END,
               CASE WHEN item_status_id NOT IN (2, 3) AND loan_patron_id IS NOT NULL THEN 'loan_while_not_out' END,
               CASE WHEN kind = 6002 AND loan_patron_id IS NOT NULL THEN 'already_returned' END,
               CASE WHEN kind = 6001 AND borrower <> loan_patron_id THEN 'lent_to_another' END
           ]) AS selection,
           item_id, assigned_branch_id AS branch_id, item_status_id, loan_patron_id, last_moved_at
    FROM item_records LEFT JOIN latest USING (item_id)
)
SELECT * FROM checked WHERE selection IS NOT NULL

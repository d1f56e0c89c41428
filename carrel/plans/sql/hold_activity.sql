SELECT DISTINCT h.organization_id AS branch_id, here.name AS branch_name,
       a125.num_value AS item_branch_id, lender.name AS item_branch, p.patron_id, p.patron_full_name AS patron_name,
       a36.num_value AS bib_id, b.browse_title AS title, kind.description AS hold_action
FROM transaction_headers h
JOIN transaction_details a6 ON a6.transaction_id = h.transaction_id AND a6.transaction_subtype_id = 6
JOIN transaction_details a36 ON a36.transaction_id = h.transaction_id AND a36.transaction_subtype_id = 36
JOIN transaction_details a125 ON a125.transaction_id = h.transaction_id AND a125.transaction_subtype_id = 125
JOIN code_tables kind
  ON kind.code_table = 'transaction_type' AND kind.scope_id IS NULL AND kind.code_id = h.transaction_type_id
JOIN patrons p ON p.patron_id = a6.num_value
JOIN organizations here ON here.organization_id = h.organization_id
JOIN organizations lender ON lender.organization_id = a125.num_value
LEFT JOIN bibs b ON b.bib_id = a36.num_value
WHERE h.transaction_type_id = 6006 AND year(h.tran_client_date) = 2024

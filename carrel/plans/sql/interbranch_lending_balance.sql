WITH lent AS (
    SELECT min(d.num_value) FILTER (d.transaction_subtype_id = 125) AS lender_id,
           min(d.num_value) FILTER (d.transaction_subtype_id = 123) AS borrower_id
    FROM transaction_headers h JOIN transaction_details d USING (transaction_id)
    WHERE h.transaction_type_id = 6001 AND year(h.tran_client_date) = 2024
    GROUP BY h.transaction_id
    HAVING count(*) FILTER (d.transaction_subtype_id = 145 AND d.num_value IN (53, 55)) = 0
), flows AS (
    SELECT lender_id, borrower_id, count(*) AS loans FROM lent WHERE lender_id <> borrower_id GROUP BY ALL
)
SELECT f.lender_id, l.name AS lender, f.borrower_id, b.name AS borrower, f.loans AS lent,
       coalesce(back.loans, 0) AS borrowed, f.loans - coalesce(back.loans, 0) AS balance
FROM flows f
JOIN organizations l ON l.organization_id = f.lender_id
JOIN organizations b ON b.organization_id = f.borrower_id
LEFT JOIN flows back ON back.lender_id = f.borrower_id AND back.borrower_id = f.lender_id

SELECT CASE WHEN month(tran_client_date) <= 6 THEN strftime(tran_client_date, '%Y01_%Y06')
            ELSE strftime(tran_client_date, '%Y07_%Y12') END AS period,
       organization_id AS branch_id, count(*) AS checkouts
FROM transaction_headers
WHERE transaction_type_id = 6001
GROUP BY ALL

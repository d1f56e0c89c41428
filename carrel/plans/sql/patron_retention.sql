WITH newcomers AS (
    SELECT patron_id, registration_date, strftime(registration_date, '%Y%m') AS registered_month,
           count(*) OVER (PARTITION BY month(registration_date)) AS new_patrons
    FROM patrons
    WHERE year(registration_date) = 2024
), lent AS (
    SELECT n.*, date_diff('month', date_trunc('month', n.registration_date), h.tran_client_date)::INT AS months_later
    FROM newcomers n
    JOIN transaction_details d ON d.num_value = n.patron_id AND d.transaction_subtype_id = 6
    JOIN transaction_headers h USING (transaction_id)
    WHERE h.transaction_type_id = 6001 AND h.tran_client_date >= date_trunc('month', n.registration_date)
)
SELECT registered_month, months_later, new_patrons, count(DISTINCT patron_id) AS active_patrons,
       count(DISTINCT patron_id) / new_patrons AS share
FROM lent
GROUP BY registered_month, months_later, new_patrons

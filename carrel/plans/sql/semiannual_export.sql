WITH coded AS (
    SELECT h.*, nullif(o.name, '') AS branch_name, nullif(c.description, '') AS patron_code
    FROM transaction_headers h
    JOIN transaction_details a7 ON a7.transaction_id = h.transaction_id AND a7.transaction_subtype_id = 7
    JOIN organizations o ON o.organization_id = h.organization_id
    JOIN code_tables c ON c.code_table = 'patron_code' AND c.scope_id IS NULL AND c.code_id = a7.num_value
    WHERE h.tran_client_date >= '2024-07-01' AND h.tran_client_date < '2025-01-01'
), branches AS (
    SELECT transaction_id, transaction_subtype_id
    FROM transaction_details JOIN organizations ON organization_id = num_value
), extracted AS (
    SELECT 'CircTrxStatistics_202407_202412' AS report, e.*
    FROM coded e
    JOIN transaction_details a38 ON a38.transaction_id = e.transaction_id AND a38.transaction_subtype_id = 38
    JOIN transaction_details a60 ON a60.transaction_id = e.transaction_id AND a60.transaction_subtype_id = 60
    JOIN branches a123 ON a123.transaction_id = e.transaction_id AND a123.transaction_subtype_id = 123
    JOIN branches a125 ON a125.transaction_id = e.transaction_id AND a125.transaction_subtype_id = 125
    WHERE e.transaction_type_id = 6001
    UNION ALL
    SELECT 'ILLRequestStatistics_202407_202412', e.*
    FROM coded e
    JOIN branches a13 ON a13.transaction_id = e.transaction_id AND a13.transaction_subtype_id = 13
    JOIN branches a149 ON a149.transaction_id = e.transaction_id AND a149.transaction_subtype_id = 149
    JOIN code_tables w ON w.code_table = 'workstation' AND w.scope_id IS NULL AND w.code_id = e.workstation_id
    WHERE e.transaction_type_id = 6033
)
SELECT report, branch_name, patron_code, count(*) AS row_count,
       min(tran_client_date) AS first_time, max(tran_client_date) AS last_time
FROM extracted
GROUP BY ALL

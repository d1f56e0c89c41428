WITH updated AS (
    SELECT *, unnest(CASE WHEN len(password_resets) > 0 THEN password_resets ELSE [NULL] END) AS request
    FROM patrons
    WHERE year(update_date) = 2024
)
SELECT p.patron_id, p.barcode, p.patron_first_last_name AS patron_name,
       strftime(p.registration_date, '%m/%d/%Y') AS registered, p.update_date, p.request.reset_request_guid,
       p.request.expiration_date AS reset_expires, p.request.entered_login, o.name AS branch_name,
       c.description AS patron_code
FROM updated p
JOIN organizations o USING (organization_id)
JOIN code_tables c ON c.code_table = 'patron_code' AND c.scope_id IS NULL AND c.code_id = p.patron_code_id

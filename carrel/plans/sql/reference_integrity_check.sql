WITH pointers (reference, id, found) AS (
    SELECT 'item_records.bib_id', bib_id, bib_id IN (SELECT bib_id FROM bibs) FROM item_records
    UNION ALL
    SELECT 'bib_tags.bib_id', bib_id, bib_id IN (SELECT bib_id FROM bibs) FROM bib_tags
    UNION ALL
    SELECT 'item_records.loan_patron_id', loan_patron_id, loan_patron_id IN (SELECT patron_id FROM patrons)
    FROM item_records
    UNION ALL
    SELECT 'notices.patron_id', patron_id, patron_id IN (SELECT patron_id FROM patrons) FROM notices
    UNION ALL
    SELECT 'notices.item_id', item_id, item_id IN (SELECT item_id FROM item_records) FROM notices
    UNION ALL
    SELECT 'requests.item_id', item_id, item_id IN (SELECT item_id FROM item_records) FROM requests
    UNION ALL
    SELECT 'item_records.assigned_branch_id', assigned_branch_id,
           assigned_branch_id IN (SELECT organization_id FROM organizations)
    FROM item_records
    UNION ALL
    SELECT 'patrons.organization_id', organization_id, organization_id IN (SELECT organization_id FROM organizations)
    FROM patrons
    UNION ALL
    SELECT 'transaction_headers.organization_id', organization_id,
           organization_id IN (SELECT organization_id FROM organizations)
    FROM transaction_headers
    UNION ALL
    SELECT 'transaction_details.transaction_id', transaction_id,
           transaction_id IN (SELECT transaction_id FROM transaction_headers)
    FROM transaction_details
    UNION ALL
    SELECT 'item_records.shelf_location_id', shelf_location_id, code_id IS NOT NULL
    FROM item_records LEFT JOIN code_tables
      ON code_table = 'shelf_location' AND scope_id = assigned_branch_id AND code_id = shelf_location_id
    UNION ALL
    SELECT 'item_records.statistical_code_id', statistical_code_id, code_id IS NOT NULL
    FROM item_records LEFT JOIN code_tables
      ON code_table = 'statistical_code' AND scope_id = assigned_branch_id AND code_id = statistical_code_id
), links (reference) AS (
    VALUES ('item_records.bib_id'), ('bib_tags.bib_id'), ('item_records.loan_patron_id'), ('notices.patron_id'),
           ('notices.item_id'), ('requests.item_id'), ('item_records.assigned_branch_id'),
           ('patrons.organization_id'), ('transaction_headers.organization_id'),
           ('transaction_details.transaction_id'), ('item_records.shelf_location_id'),
           ('item_records.statistical_code_id')
)
SELECT links.reference, count(pointers.reference) AS total_rows,
       count(pointers.reference) FILTER (id IS NULL) AS null_rows,
       count(id) FILTER (NOT found) AS dangling_rows
FROM links LEFT JOIN pointers ON pointers.reference = links.reference
GROUP BY ALL

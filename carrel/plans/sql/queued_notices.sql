SELECT n.reporting_org_id, o.abbreviation, n.delivery_option_id, n.creation_date
FROM notices n JOIN organizations o ON o.organization_id = n.reporting_org_id
WHERE n.delivery_option_id = 1

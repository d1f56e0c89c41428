SELECT organization_id AS requester_branch_id, unnest(hold_routes, recursive := true) FROM organizations

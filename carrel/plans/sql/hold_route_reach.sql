WITH RECURSIVE links AS (
    SELECT DISTINCT organization_id AS origin, responder_branch_id AS destination
    FROM (SELECT organization_id, unnest(hold_routes, recursive := true) FROM organizations)
    WHERE responder_branch_id IN (SELECT organization_id FROM organizations)
), walks AS (
    SELECT origin, destination, 1 AS taken FROM links
    UNION
    SELECT walks.origin, links.destination, taken + 1
    FROM walks JOIN links ON links.origin = walks.destination
    WHERE taken < (SELECT count(*) FROM organizations)
), shortest AS (
    SELECT origin, destination, min(taken) AS hops FROM walks WHERE origin <> destination GROUP BY ALL
)
SELECT there.origin AS requester_branch_id, there.destination AS responder_branch_id, there.hops,
       back.hops IS NOT NULL AS mutual
FROM shortest there
LEFT JOIN shortest back ON back.origin = there.destination AND back.destination = there.origin

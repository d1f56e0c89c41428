WITH RECURSIVE entries AS (
    SELECT * FROM (SELECT unnest(funds, recursive := true) FROM organizations) WHERE fund_id IS NOT NULL
), steps AS (
    SELECT DISTINCT fund_id, parent_fund_id FROM entries WHERE parent_fund_id IN (SELECT fund_id FROM entries)
), walks AS (
    SELECT fund_id, fund_id AS ancestor_id, 0 AS taken FROM entries
    UNION
    SELECT walks.fund_id, steps.parent_fund_id, taken + 1
    FROM walks JOIN steps ON steps.fund_id = walks.ancestor_id
    WHERE taken < (SELECT count(*) FROM steps)
)
SELECT fund_id, ancestor_id, min(taken) AS distance, ancestor_id NOT IN (SELECT fund_id FROM steps) AS is_root
FROM walks
GROUP BY fund_id, ancestor_id

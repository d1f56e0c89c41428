WITH totals AS (
    SELECT o.name AS branch_name, c.description AS collection, sum(i.price)::DECIMAL(29, 4) AS total_price
    FROM item_records i
    JOIN organizations o ON o.organization_id = i.assigned_branch_id
    JOIN code_tables c ON c.code_table = 'collection' AND c.scope_id IS NULL AND c.code_id = i.collection_id
    GROUP BY ALL
), written AS (
    SELECT *, (round(total_price, 2) * 100)::HUGEINT AS cents,
           format('${:,}.{:02d}', abs(cents) // 100, (abs(cents) % 100)::INT) AS dollars
    FROM totals
)
SELECT branch_name, collection, total_price,
       CASE WHEN cents < 0 THEN '(' || dollars || ')' ELSE dollars END AS total_text
FROM written

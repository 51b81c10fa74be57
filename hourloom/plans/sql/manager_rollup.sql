-- Headcount and logged time below each person, from the table of all their ancestors.
WITH RECURSIVE own AS (
    SELECT p.id, managerId, coalesce(sum(duration_seconds), 0)::BIGINT AS seconds
    FROM current_people p LEFT JOIN linked_entries ON plan_person_id = p.id GROUP BY ALL
),
chain AS (
    SELECT id AS person_id, seconds, id AS ancestor, managerId AS above, [id] AS path FROM own
    UNION ALL
    SELECT c.person_id, c.seconds, o.id, o.managerId, list_append(c.path, o.id)
    FROM chain c JOIN own o ON o.id = c.above WHERE NOT list_contains(c.path, o.id)
),
tops AS (SELECT person_id, ancestor AS top_id, len(path) - 1 AS depth FROM chain ANTI JOIN own ON own.id = above),
below AS (
    SELECT ancestor AS person_id, count(*) - 1 AS reports, sum(seconds)::BIGINT AS org_seconds FROM chain
    GROUP BY ancestor
)
SELECT person_id, top_id, depth, reports, seconds AS own_seconds, org_seconds
FROM below LEFT JOIN tops USING (person_id) JOIN own ON id = person_id

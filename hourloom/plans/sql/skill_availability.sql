-- Unassigned contracted time per skill, in each of the thirteen weeks from July.
WITH skilled AS (
    SELECT DISTINCT id AS person_id, unnest(skills).id AS skill_id FROM current_people WHERE isArchived IS NOT TRUE
)
SELECT skill_id, week_start, count(DISTINCT person_id) AS free_people,
    sum(minutes - coalesce(load, 0))::BIGINT AS free_minutes
FROM contract_days LEFT JOIN daily_loads USING (person_id, day) JOIN skilled USING (person_id)
WHERE day BETWEEN DATE '2024-07-01' AND DATE '2024-09-29' AND minutes > coalesce(load, 0) AND skill_id IS NOT NULL
GROUP BY skill_id, week_start

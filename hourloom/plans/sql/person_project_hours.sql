-- The hours per pair of planner person and project.
SELECT plan_person_id, plan_project_id, count(*) AS entries,
    coalesce(sum(duration_hours::DECIMAL(18, 2)), 0)::DOUBLE AS total_hours,
    coalesce(sum(duration_hours::DECIMAL(18, 2)) FILTER (is_billable), 0)::DOUBLE AS billable_hours,
    coalesce(sum(duration_hours::DECIMAL(18, 2)) FILTER (NOT is_billable), 0)::DOUBLE AS non_billable_hours
FROM linked_entries GROUP BY ALL

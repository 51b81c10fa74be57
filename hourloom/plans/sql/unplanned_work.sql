-- The time logged on days that no assignment of that person to that project covers.
SELECT plan_person_id AS person_id, plan_project_id AS project_id, count(*) AS entries,
    sum(duration_seconds)::BIGINT AS seconds,
    coalesce(sum(duration_seconds) FILTER (is_billable), 0)::BIGINT AS billable_seconds,
    min(date) AS first_date, max(date) AS last_date,
    EXISTS (FROM current_assignments WHERE personId = plan_person_id AND projectId = plan_project_id) AS ever_assigned
FROM linked_entries
WHERE person_matched_by_email AND project_matched_by_name AND date IS NOT NULL AND NOT EXISTS (
    FROM current_assignments WHERE personId = plan_person_id AND projectId = plan_project_id AND date BETWEEN startDate
        AND endDate)
GROUP BY plan_person_id, plan_project_id

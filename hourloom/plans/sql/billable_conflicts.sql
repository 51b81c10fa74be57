-- The entries whose billable flag differs from that of every flagged assignment covering them.
WITH covering AS (
    SELECT entry_id, personId, projectId, is_billable, date, duration_seconds
    FROM linked_entries JOIN current_assignments
        ON personId = plan_person_id AND projectId = plan_project_id AND date BETWEEN startDate AND endDate
    GROUP BY ALL HAVING bool_and(isBillable <> is_billable)
)
SELECT personId AS person_id, projectId AS project_id, is_billable AS logged_as_billable, count(*) AS entries,
    sum(duration_seconds)::BIGINT AS seconds, min(date) AS first_date, max(date) AS last_date
FROM covering GROUP BY ALL

-- The three projects with most of each team's time in each month.
WITH sums AS (
    SELECT p.teamId AS team_id, date_trunc('month', date)::DATE AS month_start, j.id, j.name,
        sum(duration_seconds)::BIGINT AS seconds
    FROM linked_entries JOIN current_people p ON p.id = plan_person_id JOIN current_projects j ON j.id = plan_project_id
    WHERE date IS NOT NULL GROUP BY ALL
)
SELECT team_id, month_start,
    row_number() OVER (PARTITION BY team_id, month_start ORDER BY seconds DESC, id) AS project_rank,
    id AS project_id, name AS project_name, seconds,
    seconds / nullif(sum(seconds) OVER (PARTITION BY team_id, month_start), 0) AS time_share
FROM sums QUALIFY project_rank <= 3

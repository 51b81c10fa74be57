-- Planned minutes beside logged seconds, per person, project and week of the first half year.
WITH planned AS (
    SELECT person_id, project_id, week_start, sum(minutes) AS minutes FROM assigned_days
    WHERE day <= DATE '2024-06-30' AND person_id IS NOT NULL AND project_id IS NOT NULL GROUP BY ALL
),
actual AS (
    SELECT plan_person_id AS person_id, plan_project_id AS project_id, date_trunc('week', date)::DATE AS week_start,
        sum(duration_seconds) AS seconds
    FROM linked_entries
    WHERE person_matched_by_email AND project_matched_by_name AND date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    GROUP BY 1, 2, 3
)
SELECT person_id, project_id, week_start, coalesce(minutes, 0)::BIGINT AS planned_minutes,
    coalesce(seconds, 0)::BIGINT AS actual_seconds, actual_seconds - 60 * planned_minutes AS variance_seconds,
    CASE WHEN seconds IS NULL THEN 'plan_only' WHEN minutes IS NULL THEN 'actual_only' ELSE 'both' END AS coverage
FROM planned FULL JOIN actual USING (person_id, project_id, week_start)

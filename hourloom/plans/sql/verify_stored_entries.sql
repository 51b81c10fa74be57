-- Per date, how the stored entries compare with the newest pull of each unit.
WITH listed AS (FROM listed_entries),
stored AS (SELECT *, deleted_at IS NOT NULL AS due FROM marked_entries),
entries AS (
    SELECT entry_id, count(l.entry_id) > 0 AS is_listed, bool_or(due) AS is_due,
        count(s.entry_id) // greatest(count(DISTINCT is_typed), 1) AS copies,
        if(is_listed, max(l.date), max(s.date)) AS day,
        is_listed AND bool_or(json_array(s.project_id, s.date, s.duration_seconds, s.is_billable, s.description)
            = json_array(l.project_id, l.date, l.duration_seconds, l.is_billable, l.description)) AS is_right
    FROM stored s FULL JOIN listed l USING (entry_id) GROUP BY entry_id
)
SELECT day AS date, count(*) FILTER (is_right) AS correct,
    count(*) FILTER (is_listed AND copies > 0 AND NOT is_right) AS outdated, count(*) FILTER (copies = 0) AS missing,
    count(*) FILTER (NOT is_listed) AS deleted_upstream, sum(greatest(copies - 1, 0))::BIGINT AS surplus_copies
FROM entries WHERE is_listed OR is_due GROUP BY day

-- What merging the newest assignments would do to each stored or arriving id.
WITH batch AS (SELECT * FROM current_assignments WHERE extract_no = (SELECT max(extract_no) FROM assignments)),
compared AS (
    SELECT coalesce(t.id, b.id) AS id, count(t.id) AS target_rows, count(b.id) > 0 AS staged,
        bool_or(t.updatedAt > b.updatedAt) AS stale,
        concat_ws(',',
            if(bool_or(t.personId IS DISTINCT FROM b.personId), 'personId', NULL),
            if(bool_or(t.projectId IS DISTINCT FROM b.projectId), 'projectId', NULL),
            if(bool_or(t.startDate IS DISTINCT FROM b.startDate), 'startDate', NULL),
            if(bool_or(t.endDate IS DISTINCT FROM b.endDate), 'endDate', NULL),
            if(bool_or(t.minutesPerDay IS DISTINCT FROM b.minutesPerDay), 'minutesPerDay', NULL),
            if(bool_or(t.note IS DISTINCT FROM b.note), 'note', NULL),
            if(bool_or(t.updatedAt IS DISTINCT FROM b.updatedAt), 'updatedAt', NULL)) AS differing
    FROM stored_assignments t FULL JOIN batch b ON t.id = b.id GROUP BY 1
)
SELECT id,
    CASE WHEN target_rows = 0 THEN 'insert' WHEN NOT staged THEN 'target_only' WHEN differing = '' THEN 'unchanged'
        WHEN stale THEN 'stale' ELSE 'update' END AS merge_action,
    target_rows, if(staged AND target_rows > 0, differing, '') AS changed_columns
FROM compared WHERE id IS NOT NULL

-- The entries that each pull added, edited or deleted.
WITH later AS (
    SELECT s.* FROM sightings s JOIN pulls p USING (extract_no) WHERE previous_no IS NOT NULL AND entry_id <> ''
),
earlier AS (
    SELECT s.* REPLACE (p.extract_no AS extract_no), p.pulled_on
    FROM sightings s JOIN pulls p ON s.extract_no = p.previous_no WHERE entry_id <> ''
),
compared AS (
    SELECT extract_no, entry_id,
        CASE WHEN e.seq IS NULL THEN 'added' WHEN l.seq IS NOT NULL THEN 'edited'
            WHEN e.date BETWEEN e.pulled_on - 90 AND e.pulled_on THEN 'deleted' END AS change_kind,
        if(change_kind <> 'edited', '', concat_ws(',',
            if(e.project_id IS DISTINCT FROM l.project_id, 'project_id', NULL),
            if(e.date IS DISTINCT FROM l.date, 'date', NULL),
            if(e.duration_seconds IS DISTINCT FROM l.duration_seconds, 'duration_seconds', NULL),
            if(e.is_billable IS DISTINCT FROM l.is_billable, 'is_billable', NULL),
            if(e.description IS DISTINCT FROM l.description, 'description', NULL))) AS changed_fields,
        coalesce(l.duration_seconds, 0) - coalesce(e.duration_seconds, 0) AS seconds_change
    FROM earlier e FULL JOIN later l USING (extract_no, entry_id)
)
SELECT * FROM compared WHERE change_kind IN ('added', 'deleted') OR change_kind = 'edited' AND changed_fields <> ''

-- The entries that differ between successive sightings.
WITH states AS (
    SELECT *, json_array(project_id, date, duration_seconds, is_billable, description)::VARCHAR AS state
    FROM sightings WHERE entry_id <> ''
)
SELECT entry_id, count(*) AS sightings, count(*) FILTER (revised) AS revisions, min(extract_no) AS first_extract,
    max(extract_no) FILTER (revised) AS last_revised_in,
    arg_min(duration_seconds, extract_no) AS first_seconds, arg_max(duration_seconds, extract_no) AS last_seconds
FROM (SELECT *, state <> lag(state) OVER (PARTITION BY entry_id ORDER BY extract_no) AS revised FROM states)
GROUP BY entry_id HAVING revisions > 0

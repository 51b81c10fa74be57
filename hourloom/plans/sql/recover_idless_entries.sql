-- The latest state of each entry without an id, told apart by user, project and start.
WITH keyed AS (
    SELECT f.* REPLACE (
        'surrogate:' || sha256(sha256(user_id) || sha256(project_id) || sha256(coalesce(timeInterval.start, '')))
        AS entry_id)
    FROM linked_facts f JOIN time_entries USING (seq) WHERE f.entry_id = ''
)
SELECT * EXCLUDE (seq, extract_no, pulled_at, billable) FROM keyed
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY extract_no DESC, seq) = 1

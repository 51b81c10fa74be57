-- One row per person and run of pulls with the same email, team, manager and archiving.
WITH seen AS (
    SELECT *, json_array(email, teamId, managerId, isArchived)::VARCHAR AS state FROM people WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, extract_no ORDER BY updatedAt DESC NULLS LAST, seq) = 1
),
opening AS (SELECT * FROM seen QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY extract_no))
SELECT id, row_number() OVER history AS version_no, email, teamId, managerId, isArchived, extract_no AS from_extract,
    lead(extract_no) OVER history AS to_extract, lead(extract_no) OVER history IS NULL AS is_current
FROM opening WINDOW history AS (PARTITION BY id ORDER BY extract_no)

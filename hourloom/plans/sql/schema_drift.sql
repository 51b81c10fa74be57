-- The fields whose kind differs between successive pulls of a collection.
WITH steps AS (
    SELECT endpoint, extract_no, lag(extract_no) OVER (PARTITION BY endpoint ORDER BY extract_no) AS previous_no
    FROM planner_records GROUP BY endpoint, extract_no
)
SELECT s.endpoint, s.extract_no, f.field AS field_name,
    CASE WHEN old.kind IS NULL THEN 'added' WHEN new.kind IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
    old.kind AS old_kind, new.kind AS new_kind
FROM steps s JOIN (SELECT DISTINCT endpoint, field FROM field_kinds) f USING (endpoint)
LEFT JOIN field_kinds old ON old.endpoint = s.endpoint AND old.field = f.field AND old.extract_no = s.previous_no
LEFT JOIN field_kinds new ON new.endpoint = s.endpoint AND new.field = f.field AND new.extract_no = s.extract_no
WHERE s.previous_no IS NOT NULL AND old.kind IS DISTINCT FROM new.kind

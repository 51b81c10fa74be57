-- Every field of every collection, at any depth, and the first pull that had it.
WITH RECURSIVE nodes AS (
    SELECT endpoint, extract_no, []::VARCHAR[] AS path, record AS value FROM planner_records
    UNION ALL
    SELECT n.endpoint, n.extract_no, if(json_type(n.value) = 'OBJECT', list_append(n.path, child.key), n.path),
        child.value
    FROM nodes n, json_each(n.value) child WHERE json_type(n.value) IN ('OBJECT', 'ARRAY')
)
SELECT endpoint, array_to_string(path, '.') AS field_path, min(extract_no) AS added_in, len(path) AS depth
FROM nodes WHERE len(path) > 0 GROUP BY endpoint, path

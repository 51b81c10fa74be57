-- The columns that staging each collection of the newest pull gives.
SELECT endpoint, field AS column_name, if(kind IN ('void', 'mixed'), 'string', kind) AS data_kind, staged_rows,
    filled AS filled_rows
FROM field_kinds JOIN (SELECT endpoint, extract_no, count(*) AS staged_rows FROM planner_records
    GROUP BY ALL) USING (endpoint, extract_no)
WHERE extract_no = (SELECT max(extract_no) FROM collection_pages)

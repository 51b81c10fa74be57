-- How heavily each stored table's key is repeated.
WITH keys AS (
    SELECT 'stored_entries' AS table_name, entry_id AS key, count(*) AS copies FROM stored_entries GROUP BY ALL
    UNION ALL SELECT 'stored_assignments', id::VARCHAR, count(*) FROM stored_assignments GROUP BY ALL
    UNION ALL VALUES ('stored_entries', NULL, 0), ('stored_assignments', NULL, 0)
)
SELECT table_name, (sum(copies) FILTER (key IS NULL))::BIGINT AS null_key_rows,
    sum(copies)::BIGINT - null_key_rows AS total_rows, count(key) AS unique_rows,
    total_rows - unique_rows AS duplicates,
    coalesce(max(copies) FILTER (key IS NOT NULL), 0) AS max_copies,
    printf('%.2fx', total_rows / nullif(unique_rows, 0)) AS factor
FROM keys GROUP BY table_name

-- The newest version of each planner record over all pulls.
WITH versions AS (
    SELECT 'people' AS table_name, id, 'updatedAt' AS version_column, seq, extract_no, updatedAt AS version_time
    FROM people
    UNION ALL SELECT 'projects', id, 'updatedAt', seq, extract_no, updatedAt FROM projects
    UNION ALL SELECT 'assignments', id, 'updatedAt', seq, extract_no, updatedAt FROM assignments
    UNION ALL SELECT 'work_contracts', id, 'updated_at', seq, extract_no, updated_at FROM work_contracts
    UNION ALL SELECT 'time_offs', id, 'id', seq, extract_no, NULL FROM time_offs
)
SELECT *, count(*) OVER (PARTITION BY table_name, id) AS copies FROM versions WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY version_time DESC NULLS LAST, seq) = 1

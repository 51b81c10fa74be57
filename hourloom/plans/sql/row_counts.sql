-- Landed rows per table and pull, with totals.
WITH landed AS (
    SELECT 'time_entries' AS table_name, extract_no FROM time_entries
    UNION ALL SELECT 'people', extract_no FROM people
    UNION ALL SELECT 'projects', extract_no FROM projects
    UNION ALL SELECT 'assignments', extract_no FROM assignments
    UNION ALL SELECT 'work_contracts', extract_no FROM work_contracts
    UNION ALL SELECT 'time_offs', extract_no FROM time_offs
)
SELECT table_name, extract_no, count(*) AS row_count,
    count(*) - lag(count(*)) OVER (PARTITION BY table_name ORDER BY extract_no) AS row_change
FROM landed GROUP BY table_name, extract_no
UNION ALL SELECT table_name, NULL, count(*), NULL FROM landed GROUP BY table_name
UNION ALL SELECT NULL, NULL, count(*), NULL FROM landed

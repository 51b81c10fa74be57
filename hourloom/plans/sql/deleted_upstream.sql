-- The planner ids that their table's newest pull lacks.
WITH seen AS (
    SELECT 'people' AS table_name, id, extract_no FROM people
    UNION SELECT 'projects', id, extract_no FROM projects
    UNION SELECT 'assignments', id, extract_no FROM assignments
    UNION SELECT 'work_contracts', id, extract_no FROM work_contracts
    UNION SELECT 'time_offs', id, extract_no FROM time_offs
)
SELECT table_name, id, min(extract_no) AS first_extract, max(extract_no) AS last_extract, count(*) AS extracts_seen,
    min(later_pulls) AS extracts_missed
FROM (SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY extract_no DESC) - 1 AS later_pulls FROM seen)
WHERE id IS NOT NULL GROUP BY table_name, id HAVING extracts_missed > 0

-- The rows that each typed table gets from each pull of the landed pages.
WITH unpacked AS (
    SELECT extract_no, CASE
        WHEN source_kind = 'tracker' THEN 'time_entries'
        WHEN endpoint IN ('people', 'projects', 'assignments') THEN endpoint
        WHEN endpoint = 'contracts' THEN 'work_contracts'
        WHEN endpoint IN ('leave', 'rostered_off', 'holidays') THEN 'time_offs' END AS table_name
    FROM landed_records
)
SELECT table_name, extract_no, count(*) AS row_count FROM unpacked WHERE table_name IS NOT NULL GROUP BY ALL

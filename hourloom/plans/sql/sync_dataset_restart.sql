-- Per table: its size when the newest run stops at plan_assignments, and after the restart.
WITH keys AS (
    SELECT table_name, key, bool_or(age = 2) AS earlier, bool_or(age = 1) AS newest
    FROM batch_keys WHERE age <= 2 GROUP BY ALL
),
progress AS (
    SELECT table_name, NOT bool_or(table_name = 'plan_assignments') OVER (ORDER BY run_order, table_name) AS committed
    FROM live_tables
)
SELECT table_name, count(key) FILTER (earlier OR committed) AS rows_at_stop, count(key) AS rows_final,
    count(key) FILTER (earlier AND newest) AS updated_keys
FROM progress LEFT JOIN keys USING (table_name) GROUP BY table_name

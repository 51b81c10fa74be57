-- Per manifest table: the records processed and the rows stored afterwards, with a row of sums.
WITH stored AS (
    SELECT 'plan_assignments' AS table_name, id::VARCHAR AS key FROM stored_assignments
    UNION ALL
    SELECT 'tracked_time', entry_id FROM deduplicated_entries
    WHERE EXISTS (FROM batch_keys WHERE age = 1 AND is_tracker AND table_name = 'tracked_time')
    UNION ALL
    SELECT 'tracked_time', entry_id FROM stored_entries
    WHERE NOT EXISTS (FROM batch_keys WHERE age = 1 AND is_tracker AND table_name = 'tracked_time')
),
batches AS (
    SELECT table_name, if(is_tracker, count(DISTINCT [key]), count(*)) AS rows_processed
    FROM batch_keys WHERE age = 1 GROUP BY table_name, is_tracker
),
merged AS (
    SELECT * FROM stored
    UNION ALL
    (SELECT table_name, key FROM batch_keys WHERE age = 1 AND key IS NOT NULL EXCEPT SELECT * FROM stored)
),
per_table AS (
    SELECT m.table_name, coalesce(b.rows_processed, 0) AS rows_processed,
        CASE WHEN b.table_name IS NOT NULL OR m.table_name IN ('plan_assignments', 'tracked_time')
            THEN (SELECT count(*) FROM merged WHERE merged.table_name = m.table_name) END AS target_rows
    FROM sync_manifest m LEFT JOIN batches b ON b.table_name = m.table_name
)
SELECT table_name, coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
    coalesce(sum(target_rows), if(table_name IS NULL, 0, NULL))::BIGINT AS target_rows
FROM per_table GROUP BY ROLLUP (table_name)

-- Per table and key: what syncing every pull in turn leaves of the two stored tables and the landed records.
WITH time_fields AS (
    SELECT table_name, endpoint, CASE
        WHEN table_name = 'plan_assignments' OR endpoint IN (SELECT endpoint FROM field_kinds WHERE field = 'updatedAt')
        THEN 'updatedAt' ELSE 'updated_at' END AS field
    FROM live_tables WHERE NOT is_tracker
),
versions AS (
    SELECT table_name, id::VARCHAR AS record_key, extract_no, kind IS NOT NULL AS has_time,
        max(CASE WHEN regexp_full_match(record ->> field, iso_instant)
            THEN try_cast(record ->> field AS TIMESTAMPTZ) END) AS updated
    FROM constants, time_fields JOIN planner_records USING (endpoint)
    LEFT JOIN field_kinds USING (endpoint, extract_no, field) GROUP BY ALL
    UNION ALL
    SELECT table_name, entry_id, extract_no, true, first(updatedAt ORDER BY arrival)
    FROM live_tables, record_facts WHERE is_tracker GROUP BY ALL
),
merged AS (
    SELECT table_name, record_key, bool_or(has_time) AS has_time,
        first(updated ORDER BY extract_no DESC) FILTER (has_time) AS updated
    FROM versions WHERE record_key IS NOT NULL GROUP BY table_name, record_key
),
stored AS (
    SELECT 'plan_assignments' AS table_name, id::VARCHAR AS record_key, updatedAt, legacyCode AS legacy
    FROM stored_assignments
    UNION ALL
    SELECT 'tracked_time', entry_id, updatedAt, approval_state
    FROM deduplicated_entries WHERE EXISTS (FROM record_facts)
    UNION ALL
    SELECT 'tracked_time', entry_id, updatedAt, approval_state FROM stored_entries WHERE NOT EXISTS (FROM record_facts)
)
SELECT table_name, record_key, count(*) AS stored_rows, max(if(has_time, updated, updatedAt)) AS update_time,
    max(legacy) AS legacy_value
FROM merged FULL JOIN stored USING (table_name, record_key)
WHERE table_name IN (SELECT table_name FROM live_tables) GROUP BY ALL

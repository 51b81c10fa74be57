-- Per table: its size after loading the oldest pull, and after rebuilding it from the newest.
WITH keys AS (
    SELECT table_name, key, bool_or(is_oldest) AS before,
        bool_or(age = 1) OR NOT bool_or(bool_or(age = 1)) OVER (PARTITION BY table_name) AS after
    FROM batch_keys WHERE is_oldest OR age = 1 GROUP BY table_name, key
),
widths AS (
    SELECT endpoint, count(DISTINCT field) AS width FROM field_kinds
    WHERE extract_no IN (SELECT extract_no FROM page_pulls WHERE NOT is_tracker AND (is_oldest OR age = 1))
    GROUP BY endpoint
)
SELECT table_name, count(key) FILTER (before) AS rows_before, count(key) FILTER (after) AS rows_after,
    count(key) FILTER (before AND NOT after) AS removed_keys,
    if(is_tracker, 27, coalesce(width, 0))::BIGINT AS column_count
FROM keys JOIN live_tables USING (table_name) LEFT JOIN widths USING (endpoint)
GROUP BY ALL

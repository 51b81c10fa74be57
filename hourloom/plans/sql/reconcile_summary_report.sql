-- The tracker's and the warehouse's time from 2 to 18 April, by user and project, with subtotals.
WITH tracked AS (
    SELECT * FROM all_facts
    WHERE entry_id IS NOT NULL AND extract_no
        = if(is_typed, (SELECT max(extract_no) FROM time_entries), (SELECT max(extract_no) FROM report_pages))
    QUALIFY row_number() OVER (PARTITION BY is_typed, entry_id ORDER BY seq, arrival) = 1
),
sides AS (
    SELECT coalesce(user_id, '') AS user_id, coalesce(project_id, '') AS project_id, is_stored, is_billable,
        duration_seconds AS seconds
    FROM (SELECT *, false AS is_stored FROM tracked UNION ALL BY NAME SELECT *, true AS is_stored FROM stored_entries)
    WHERE make_timestamp(epoch_us(start_time))::DATE BETWEEN DATE '2024-04-02' AND DATE '2024-04-18'
),
sums AS (
    SELECT CASE grouping(user_id, project_id) WHEN 0 THEN 'project' WHEN 1 THEN 'user' ELSE 'total' END
            AS summary_level,
        user_id, project_id,
        coalesce(sum(seconds) FILTER (NOT is_stored), 0)::BIGINT AS tracker_seconds,
        coalesce(sum(seconds) FILTER (NOT is_stored AND is_billable), 0)::BIGINT AS tracker_billable_seconds,
        coalesce(sum(seconds) FILTER (is_stored), 0)::BIGINT AS stored_seconds,
        coalesce(sum(seconds) FILTER (is_stored AND is_billable), 0)::BIGINT AS stored_billable_seconds
    FROM sides GROUP BY ROLLUP (user_id, project_id)
)
SELECT *, greatest(
    abs(tracker_seconds - stored_seconds),
    abs(tracker_billable_seconds - stored_billable_seconds),
    abs((tracker_seconds - tracker_billable_seconds) - (stored_seconds - stored_billable_seconds))) > 360 AS differs
FROM sums

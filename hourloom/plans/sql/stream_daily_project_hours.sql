-- The daily project totals once every raw entry has arrived.
SELECT project_id, date, count(*) AS entries, sum(duration_seconds)::BIGINT AS seconds,
    coalesce(sum(duration_seconds) FILTER (is_billable), 0)::BIGINT AS billable_seconds
FROM current_entries GROUP BY ALL

-- The hours of the trailing window by user and project, with subtotals.
SELECT CASE grouping(user_id, project_id) WHEN 0 THEN 'project' WHEN 1 THEN 'user' ELSE 'total' END AS summary_level,
    user_id, project_id, count(*) AS entries,
    printf('%.2f', coalesce(sum(duration_seconds), 0) / 3600)::DOUBLE + 0 AS total_hours,
    printf('%.2f', coalesce(sum(duration_seconds) FILTER (is_billable), 0) / 3600)::DOUBLE + 0 AS billable_hours,
    printf('%.2f', coalesce(sum(duration_seconds) FILTER (NOT is_billable), 0) / 3600)::DOUBLE + 0 AS non_billable_hours
FROM current_entries, (SELECT max(pulled_on) AS today FROM pulls)
WHERE make_timestamp(epoch_us(start_time))::DATE BETWEEN today - 90 AND today
GROUP BY ROLLUP (user_id, project_id)

-- What each raw pull holds.
SELECT extract_no, count(*) AS total_entries, count(*) FILTER (is_billable) AS billable_entries,
    count(*) FILTER (NOT is_billable) AS non_billable_entries,
    printf('%.1f%%', billable_entries / total_entries * 100) AS billable_percentage,
    printf('%.2f', coalesce(sum(duration_seconds), 0) / 3600)::DOUBLE + 0 AS total_hours,
    printf('%.2f', coalesce(sum(duration_seconds) FILTER (is_billable), 0) / 3600)::DOUBLE + 0 AS billable_hours,
    printf('%.2f', coalesce(sum(duration_seconds) FILTER (NOT is_billable), 0) / 3600)::DOUBLE + 0
        AS non_billable_hours,
    count(DISTINCT lower(nullif(user_email, ''))) AS unique_users,
    count(DISTINCT nullif(project_name, '')) AS unique_projects,
    count(DISTINCT nullif(entry_id, '')) AS unique_ids,
    count(nullif(entry_id, '')) - unique_ids AS duplicates_detected
FROM facts GROUP BY extract_no

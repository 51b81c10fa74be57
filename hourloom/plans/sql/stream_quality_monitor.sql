-- Each pull's counters once every raw entry has arrived.
SELECT extract_no, count(*) AS entries, sum(duration_seconds)::BIGINT AS seconds,
    count(*) FILTER (entry_id = '') AS missing_ids,
    count(nullif(entry_id, '')) - count(DISTINCT nullif(entry_id, '')) AS duplicates,
    count(*) FILTER (billable IS NULL) AS missing_flags,
    count(*) FILTER (plan_person_id IS NULL) AS unmatched_people,
    count(*) FILTER (plan_project_id IS NULL) AS unmatched_projects
FROM linked_facts GROUP BY extract_no

-- Every stored entry with its links to the newest plan.
SELECT entry_id, user_email, project_name, date, duration_seconds, p.plan_id AS plan_person_id,
    j.plan_id AS plan_project_id,
    p.plan_id IS NOT NULL AS person_matched_by_email, j.plan_id IS NOT NULL AS project_matched_by_name
FROM stored_entries
LEFT JOIN person_lookup p ON p.lookup_key = user_email
LEFT JOIN project_lookup j ON j.lookup_key = project_name

-- Each raw entry's planner ids, by its values as they are and by its cleaned values.
SELECT seq, plan_person_id, plan_project_id, person_matched_by_email, project_matched_by_name,
    p.plan_id AS cleaned_person_id, j.plan_id AS cleaned_project_id
FROM (FROM linked_facts, constants)
LEFT JOIN person_lookup p ON p.lookup_key = regexp_replace(lower(user_email), padding, '', 'g')
LEFT JOIN project_lookup j ON j.lookup_key = regexp_replace(project_name, padding, '', 'g')

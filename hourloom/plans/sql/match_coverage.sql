-- How many entries of each pull link to that pull's people and projects.
SELECT f.extract_no, count(*) AS entries,
    count(p.plan_id) AS matched_people, entries - matched_people AS unmatched_people,
    printf('%.1f%%', matched_people / entries * 100) AS people_percentage,
    count(j.plan_id) AS matched_projects, entries - matched_projects AS unmatched_projects,
    printf('%.1f%%', matched_projects / entries * 100) AS projects_percentage
FROM facts f
LEFT JOIN lookups_per_pull p ON p.kind = 'person' AND p.extract_no = f.extract_no AND p.lookup_key = f.user_email
LEFT JOIN lookups_per_pull j ON j.kind = 'project' AND j.extract_no = f.extract_no AND j.lookup_key = f.project_name
GROUP BY f.extract_no

-- The ids that current planner rows point to and that no record has.
WITH pointers AS (
    SELECT 'assignments.personId' AS reference_name, 'people' AS target, personId AS missing_id, id
    FROM current_assignments
    UNION ALL SELECT 'assignments.projectId', 'projects', projectId, id FROM current_assignments
    UNION ALL SELECT 'assignments.roleId', 'job_roles', roleId, id FROM current_assignments
    UNION ALL SELECT 'work_contracts.personId', 'people', personId, id FROM current_contracts
    UNION ALL SELECT 'work_contracts.roleId', 'job_roles', roleId, id FROM current_contracts
    UNION ALL SELECT 'time_offs.personId', 'people', personId, id FROM current_time_offs
    UNION ALL SELECT 'people.managerId', 'people', managerId, id FROM current_people
),
known AS (
    SELECT 'people' AS target, id AS missing_id FROM people
    UNION SELECT 'projects', id FROM projects
    UNION SELECT 'job_roles', id FROM job_roles
)
SELECT reference_name, missing_id, count(*) AS referring_rows, min(id) AS first_referrer
FROM pointers ANTI JOIN known USING (target, missing_id) WHERE missing_id IS NOT NULL GROUP BY ALL

-- Tracker projects grouped with planner projects by the transitive closure of sharing a name.
WITH RECURSIVE held AS (
    SELECT 'tracker:' || projectId AS project, projectId AS tracker_id, NULL::BIGINT AS plan_id,
        nullif(regexp_replace(lower(projectName), padding, '', 'g'), '') AS name
    FROM (SELECT DISTINCT projectId, projectName FROM time_entries), constants WHERE projectId <> ''
    UNION SELECT 'plan:' || id, NULL, id, nullif(lower(lookup_key), '') FROM planner_keys
    WHERE kind = 'project' AND id <> 0
),
reach AS (
    SELECT tracker_id AS project_id, project AS other FROM held WHERE tracker_id IS NOT NULL
    UNION
    SELECT r.project_id, b.project FROM reach r JOIN held a ON a.project = r.other JOIN held b ON b.name = a.name
)
SELECT project_id, min(tracker_id) AS group_id, count(DISTINCT name) AS names,
    count(DISTINCT plan_id) AS plan_candidates,
    if(plan_candidates = 1, min(plan_id), NULL) AS plan_project_id
FROM reach JOIN held ON project = other GROUP BY project_id

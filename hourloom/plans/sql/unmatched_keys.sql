-- The emails and project names that do not link, and why.
WITH unlinked AS (
    SELECT 'person' AS kind, user_email AS raw_value, duration_seconds, date FROM linked_entries
    WHERE plan_person_id IS NULL
    UNION ALL SELECT 'project', project_name, duration_seconds, date FROM linked_entries WHERE plan_project_id IS NULL
),
summed AS (
    SELECT kind, raw_value, regexp_replace(lower(raw_value), padding, '', 'g') AS folded,
        count(*) AS entries, sum(duration_seconds)::BIGINT AS seconds, max(date) AS last_date
    FROM unlinked, constants GROUP BY ALL
)
SELECT kind, raw_value,
    CASE WHEN folded = '' THEN 'blank'
        WHEN EXISTS (FROM lookups_per_pull l WHERE is_newest AND l.kind = s.kind AND lower(lookup_key) = folded)
            THEN 'case_or_padding'
        WHEN EXISTS (FROM planner_keys k WHERE k.kind = s.kind AND lower(lookup_key) = folded) THEN 'former_or_invalid'
        ELSE 'unknown' END AS reason,
    entries, seconds, last_date
FROM summed s

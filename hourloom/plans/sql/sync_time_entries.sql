-- The stored entries after the tracker's newest landed records are linked and merged into them.
WITH keys AS (
    SELECT endpoint, id, arrival, regexp_replace(CASE endpoint
        WHEN 'people' THEN lower(CASE WHEN json_type(record, 'email') = 'VARCHAR'
            THEN json_extract_string(record, 'email') END)
        WHEN 'projects' THEN CASE WHEN json_type(record, 'name') = 'VARCHAR'
            THEN json_extract_string(record, 'name') END
        END, padding, '', 'g') AS lookup_key
    FROM planner_records, constants WHERE extract_no = (SELECT max(extract_no) FROM collection_pages)
),
lookup AS (
    SELECT endpoint, lookup_key, arg_max(id, arrival) AS plan_id FROM keys WHERE lookup_key <> '' AND id <> 0
    GROUP BY ALL
),
batch AS (
    SELECT f.* EXCLUDE (arrival, extract_no, pulled_at, billable, present_keys) REPLACE (
        p.plan_id AS plan_person_id, p.plan_id IS NOT NULL AS person_matched_by_email,
        j.plan_id AS plan_project_id, j.plan_id IS NOT NULL AS project_matched_by_name)
    FROM record_facts f
    LEFT JOIN lookup p ON p.endpoint = 'people' AND p.lookup_key = f.user_email
    LEFT JOIN lookup j ON j.endpoint = 'projects' AND j.lookup_key = f.project_name
    WHERE extract_no = (SELECT max(extract_no) FROM report_pages)
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY arrival) = 1
)
SELECT * FROM stored_entries WHERE NOT EXISTS (FROM batch)
UNION ALL BY NAME
SELECT * FROM deduplicated_entries ANTI JOIN batch USING (entry_id) WHERE EXISTS (FROM batch)
UNION ALL BY NAME
SELECT b.*, t.approval_state FROM batch b LEFT JOIN deduplicated_entries t USING (entry_id) WHERE b.entry_id IS NOT NULL

-- Terms that the statements share. A statement computes only those it uses.
WITH RECURSIVE
constants AS (
    SELECT
        '^[\pZ\x09-\x0d\x1c-\x1f\x{85}]+|[\pZ\x09-\x0d\x1c-\x1f\x{85}]+$' AS padding,
        '\d{4}-\d\d-\d\d' AS iso_date,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)' AS iso_instant
),

-- Landed responses, their pages and their records.
responses AS (
    SELECT *, CASE WHEN good THEN body::JSON END AS document
    FROM (
        SELECT *, coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
            AS good
        FROM (
            SELECT 'planner' AS source_kind, * FROM collection_pages
            UNION ALL BY NAME
            SELECT 'tracker' AS source_kind, 'report' AS endpoint, * FROM report_pages
        )
    )
),
parsed_responses AS (
    SELECT *, len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) AS record_count
    FROM (
        SELECT *, CASE source_kind
            WHEN 'planner' THEN json_extract(document, '$.values[*]')
            ELSE json_extract(document, '$.timeentries[*]') END AS elements
        FROM responses
    )
),
landed_pages AS (
    SELECT * FROM (
        SELECT * FROM parsed_responses WHERE good
        QUALIFY seq = min(seq) OVER (PARTITION BY source_kind, extract_no, endpoint, slice_no, page_no)
    )
    QUALIFY (page_no > min(page_no) FILTER (record_count < page_size)
        OVER (PARTITION BY source_kind, extract_no, slice_no))
        IS NOT TRUE
),
landed_records AS (
    SELECT * FROM (
        SELECT source_kind, extract_no, pulled_at, endpoint, slice_no, page_no,
            generate_subscripts(elements, 1) - 1 AS pos, unnest(elements) AS record
        FROM landed_pages
    )
    WHERE json_type(record) = 'OBJECT'
),
planner_records AS (
    SELECT *, [slice_no, page_no, pos] AS arrival,
        CASE WHEN json_type(record, 'id') LIKE '%INT' THEN try_cast(record ->> 'id' AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(record ->> 'updatedAt', (SELECT iso_instant FROM constants))
            THEN try_cast(record ->> 'updatedAt' AS TIMESTAMPTZ) END AS updatedAt
    FROM landed_records WHERE source_kind = 'planner'
),
record_fields AS (
    SELECT r.endpoint, r.extract_no, f.key AS field, replace(f.type, 'UBIGINT', 'BIGINT') AS type
    FROM planner_records r, json_each(r.record) f
),
field_kinds AS (
    SELECT endpoint, extract_no, field, count(*) FILTER (type <> 'NULL') AS filled,
        CASE coalesce(string_agg(DISTINCT type, '+' ORDER BY type) FILTER (type <> 'NULL'), '')
            WHEN '' THEN 'void' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT+DOUBLE' THEN 'double'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct'
            ELSE 'mixed' END AS kind
    FROM record_fields GROUP BY endpoint, extract_no, field
),
tracker_records AS (
    SELECT extract_no, pulled_at, slice_no, page_no, pos, [slice_no, page_no, pos] AS arrival,
        json_keys(record) AS present_keys,
        CASE WHEN json_type(record, '_id') = 'VARCHAR' THEN record ->> '_id' END AS _id,
        CASE WHEN json_type(record, 'id') = 'VARCHAR' THEN record ->> 'id' END AS id,
        CASE WHEN json_type(record, 'description') = 'VARCHAR' THEN record ->> 'description' END AS description,
        CASE WHEN json_type(record, 'userId') = 'VARCHAR' THEN record ->> 'userId' END AS userId,
        CASE WHEN json_type(record, 'userName') = 'VARCHAR' THEN record ->> 'userName' END AS userName,
        CASE WHEN json_type(record, 'userEmail') = 'VARCHAR' THEN record ->> 'userEmail' END AS userEmail,
        CASE WHEN json_type(record, 'projectId') = 'VARCHAR' THEN record ->> 'projectId' END AS projectId,
        CASE WHEN json_type(record, 'projectName') = 'VARCHAR' THEN record ->> 'projectName' END AS projectName,
        CASE WHEN json_type(record, 'clientId') = 'VARCHAR' THEN record ->> 'clientId' END AS clientId,
        CASE WHEN json_type(record, 'clientName') = 'VARCHAR' THEN record ->> 'clientName' END AS clientName,
        CASE WHEN json_type(record, 'taskId') = 'VARCHAR' THEN record ->> 'taskId' END AS taskId,
        CASE WHEN json_type(record, 'taskName') = 'VARCHAR' THEN record ->> 'taskName' END AS taskName,
        CASE WHEN json_type(record, 'billable') = 'BOOLEAN' THEN (record ->> 'billable') = 'true' END AS billable,
        try_cast((record -> 'billableAmount')::VARCHAR AS DOUBLE) AS billableAmount,
        try_cast((record -> 'costAmount')::VARCHAR AS DOUBLE) AS costAmount,
        {
            'start': CASE WHEN json_type(record, '$.timeInterval.start') = 'VARCHAR'
                THEN record ->> '$.timeInterval.start' END,
            'end': CASE WHEN json_type(record, '$.timeInterval.end') = 'VARCHAR'
                THEN record ->> '$.timeInterval.end' END,
            'duration': CASE WHEN json_type(record, '$.timeInterval.duration') LIKE '%INT'
                THEN try_cast(record ->> '$.timeInterval.duration' AS BIGINT) END
        } AS timeInterval,
        list_transform(json_extract(record, '$.tags[*]'),
            lambda tag: {'name': CASE WHEN json_type(tag, 'name') = 'VARCHAR'
                THEN json_extract_string(tag, 'name') END}) AS tags
    FROM landed_records WHERE source_kind = 'tracker'
),

-- Facts, from typed rows and from records. `stays_null` lists the keys whose null is explicit.
all_facts AS NOT MATERIALIZED (
    SELECT is_typed, seq, arrival, extract_no, pulled_at, billable, present_keys,
        coalesce(nullif(_id, ''), id, if('id' IN stays_null, NULL, '')) AS entry_id,
        coalesce(userId, if('userId' IN stays_null, NULL, '')) AS user_id,
        coalesce(projectId, if('projectId' IN stays_null, NULL, '')) AS project_id,
        coalesce(clientId, if('clientId' IN stays_null, NULL, '')) AS client_id,
        coalesce(userName, if('userName' IN stays_null, NULL, '')) AS user_name,
        coalesce(userEmail, if('userEmail' IN stays_null, NULL, '')) AS user_email,
        coalesce(projectName, if('projectName' IN stays_null, NULL, '')) AS project_name,
        coalesce(clientName, if('clientName' IN stays_null, NULL, '')) AS client_name,
        CASE WHEN coalesce(timeInterval.start, '') = '' THEN make_timestamp(epoch_us(pulled_at))::DATE
            WHEN regexp_full_match(split_part(timeInterval.start, 'T', 1), iso_date)
            THEN try_cast(split_part(timeInterval.start, 'T', 1) AS DATE) END AS date,
        CASE WHEN regexp_full_match(timeInterval.start, iso_instant)
            THEN try_cast(timeInterval.start AS TIMESTAMPTZ) END AS start_time,
        CASE WHEN regexp_full_match(timeInterval.end, iso_instant)
            THEN try_cast(timeInterval.end AS TIMESTAMPTZ) END AS end_time,
        coalesce(timeInterval.duration, 0) AS duration_seconds,
        duration_seconds // 60 AS duration_minutes,
        printf('%.2f', duration_seconds / 3600)::DOUBLE + 0 AS duration_hours,
        coalesce(billable, if('billable' IN stays_null, NULL, false)) AS is_billable,
        coalesce(billableAmount, if('billableAmount' IN stays_null, NULL, 0)) AS billable_amount,
        coalesce(costAmount, if('costAmount' IN stays_null, NULL, 0)) AS cost_amount,
        coalesce(description, if('description' IN stays_null, NULL, '')) AS description,
        coalesce(list_transform(tags, lambda tag: coalesce(tag.name, '')), []) AS tags,
        coalesce(taskId, if('taskId' IN stays_null, NULL, '')) AS task_id,
        coalesce(taskName, if('taskName' IN stays_null, NULL, '')) AS task_name,
        NULL::BIGINT AS plan_person_id, NULL::BIGINT AS plan_project_id,
        false AS person_matched_by_email, false AS project_matched_by_name,
        coalesce(start_time, pulled_at) AS createdAt,
        coalesce(end_time, createdAt) AS updatedAt
    FROM (
        SELECT true AS is_typed, []::VARCHAR[] AS stays_null, * FROM time_entries
        UNION ALL BY NAME
        SELECT false AS is_typed, present_keys AS stays_null, * FROM tracker_records
    ), constants
),
facts AS (SELECT * EXCLUDE (is_typed, arrival, present_keys) FROM all_facts WHERE is_typed),
record_facts AS (SELECT * EXCLUDE (is_typed, seq) FROM all_facts WHERE NOT is_typed),
sightings AS (SELECT * FROM facts QUALIFY seq = min(seq) OVER (PARTITION BY extract_no, entry_id)),
current_entries AS (SELECT * FROM sightings QUALIFY extract_no = max(extract_no) OVER (PARTITION BY entry_id)),
pulls AS (
    SELECT extract_no, make_timestamp(epoch_us(max(pulled_at)))::DATE AS pulled_on,
        lag(extract_no) OVER (ORDER BY extract_no) AS previous_no
    FROM time_entries GROUP BY extract_no
),

-- Links to the plan.
planner_keys AS (
    SELECT 'person' AS kind, extract_no, seq, id, regexp_replace(lower(email), padding, '', 'g') AS lookup_key,
        extract_no = max(extract_no) OVER () AS is_newest
    FROM people, constants
    UNION ALL
    SELECT 'project', extract_no, seq, id, regexp_replace(name, padding, '', 'g'), extract_no = max(extract_no) OVER ()
    FROM projects, constants
),
lookups_per_pull AS (
    SELECT kind, extract_no, is_newest, lookup_key, arg_max(id, seq) AS plan_id, count(DISTINCT id) AS candidate_ids
    FROM planner_keys WHERE lookup_key <> '' AND id <> 0 GROUP BY ALL
),
person_lookup AS (SELECT lookup_key, plan_id FROM lookups_per_pull WHERE is_newest AND kind = 'person'),
project_lookup AS (SELECT lookup_key, plan_id FROM lookups_per_pull WHERE is_newest AND kind = 'project'),
linked_facts AS (
    SELECT f.* REPLACE (
        p.plan_id AS plan_person_id, p.plan_id IS NOT NULL AS person_matched_by_email,
        j.plan_id AS plan_project_id, j.plan_id IS NOT NULL AS project_matched_by_name)
    FROM facts f
    LEFT JOIN person_lookup p ON p.lookup_key = f.user_email
    LEFT JOIN project_lookup j ON j.lookup_key = f.project_name
),
linked_entries AS (SELECT * FROM linked_facts WHERE seq IN (SELECT seq FROM current_entries)),

-- The planner's current rows, and the days they cover.
current_people AS (
    SELECT * FROM people WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_no DESC, updatedAt DESC NULLS LAST, seq) = 1
),
current_projects AS (
    SELECT * FROM projects WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_no DESC, updatedAt DESC NULLS LAST, seq) = 1
),
current_assignments AS (
    SELECT * FROM assignments WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_no DESC, updatedAt DESC NULLS LAST, seq) = 1
),
current_contracts AS (
    SELECT * FROM work_contracts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_no DESC, updated_at DESC NULLS LAST, seq) = 1
),
current_time_offs AS (
    SELECT * FROM time_offs WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_no DESC, seq) = 1
),
workdays AS (
    SELECT day::DATE AS day, date_trunc('week', day)::DATE AS week_start, row_number() OVER (ORDER BY day) AS workday_no
    FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) days(day) WHERE isodow(day) <= 5
),
contract_days AS (
    SELECT c.personId AS person_id, w.*, c.roleId AS role_id, coalesce(c.minutesPerDay, 0) AS minutes
    FROM current_contracts c JOIN workdays w ON w.day BETWEEN c.startDate AND coalesce(c.endDate, DATE '9999-12-31')
    WHERE c.personId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.personId, w.day ORDER BY c.startDate DESC, c.id DESC) = 1
),
assigned_days AS (
    SELECT a.personId AS person_id, a.projectId AS project_id, a.roleId AS role_id, a.isBillable,
        a.minutesPerDay AS minutes, w.*
    FROM current_assignments a JOIN workdays w ON w.day BETWEEN a.startDate AND a.endDate WHERE a.minutesPerDay > 0
),
daily_loads AS (SELECT person_id, day, sum(minutes) AS load FROM assigned_days GROUP BY ALL),
days_off AS (
    SELECT t.personId AS person_id, w.day, bool_or(t.minutesPerDay IS NULL) AS whole_day,
        sum(t.minutesPerDay) AS minutes_off
    FROM current_time_offs t JOIN workdays w ON w.day BETWEEN t.startDate AND t.endDate GROUP BY ALL
),

-- The warehouse. A unit vouches for the entries that its newest pull lacks only if that pull is whole.
units AS (
    SELECT is_typed, max(extract_no) AS newest_no, max((extract_no, pulled_at))[2] AS last_pulled_at,
        is_typed OR NOT EXISTS (
            SELECT 1 FROM report_pages r WHERE extract_no = (SELECT max(extract_no) FROM report_pages) AND (
                SELECT bool_or(record_count < page_size) AND count(*) = max(page_no) FROM landed_pages p
                WHERE (source_kind, p.extract_no, p.slice_no) = ('tracker', r.extract_no, r.slice_no)) IS NOT TRUE
        ) AS whole
    FROM (VALUES (true), (false)) AS kinds(is_typed) LEFT JOIN all_facts USING (is_typed) GROUP BY is_typed
),
listed_entries AS (
    SELECT f.* FROM all_facts f JOIN units USING (is_typed) WHERE extract_no = newest_no AND entry_id <> ''
    QUALIFY row_number() OVER (PARTITION BY is_typed, entry_id ORDER BY seq, arrival) = 1
),
marked_entries AS (
    SELECT s.*, (
        SELECT CASE WHEN bool_and(whole AND (last_pulled_at IS NULL OR (make_timestamp(epoch_us(last_pulled_at))::DATE
            - make_timestamp(epoch_us(start_time))::DATE BETWEEN 0 AND 90) IS TRUE)) THEN max(last_pulled_at) END
        FROM units WHERE (owners IS NULL OR is_typed IN owners) AND unlisted) AS deleted_at
    FROM stored_entries s
    LEFT JOIN (SELECT entry_id, list(DISTINCT is_typed) AS owners FROM all_facts GROUP BY entry_id) USING (entry_id),
    LATERAL (SELECT s.entry_id <> '' AND s.entry_id NOT IN (SELECT entry_id FROM listed_entries) AS unlisted)
),
deduplicated_entries AS (
    SELECT * FROM stored_entries
    QUALIFY (SELECT count(entry_id) = count(DISTINCT entry_id) FROM stored_entries)
        OR entry_id IS NOT NULL AND row_number() OVER (PARTITION BY entry_id ORDER BY updatedAt DESC NULLS LAST,
            user_id NULLS FIRST, project_id NULLS FIRST, client_id NULLS FIRST, user_name NULLS FIRST,
            user_email NULLS FIRST, project_name NULLS FIRST, client_name NULLS FIRST, date NULLS FIRST,
            start_time NULLS FIRST, end_time NULLS FIRST, duration_seconds NULLS FIRST, is_billable NULLS FIRST,
            billable_amount NULLS FIRST, cost_amount NULLS FIRST, description NULLS FIRST,
            approval_state NULLS FIRST, createdAt NULLS FIRST) = 1
),
live_tables AS (
    SELECT *, source_kind IS NOT DISTINCT FROM 'tracker' AS is_tracker FROM sync_manifest
    WHERE table_name <> 'plan_actuals'
),
page_pulls AS (
    SELECT source_kind = 'tracker' AS is_tracker, extract_no,
        row_number() OVER (PARTITION BY source_kind ORDER BY extract_no DESC) AS age,
        extract_no = min(extract_no) OVER (PARTITION BY source_kind) AS is_oldest
    FROM responses GROUP BY source_kind, extract_no
),
-- One row per manifest table and record. `age` is 1 for the newest pull.
batch_keys AS (
    SELECT * FROM (
        SELECT t.table_name, t.is_tracker, r.extract_no, r.id::VARCHAR AS key
        FROM live_tables t JOIN planner_records r USING (endpoint) WHERE NOT t.is_tracker
        UNION ALL
        SELECT t.table_name, t.is_tracker, f.extract_no, f.entry_id FROM live_tables t, record_facts f
        WHERE t.is_tracker
    ) JOIN page_pulls USING (is_tracker, extract_no)
)

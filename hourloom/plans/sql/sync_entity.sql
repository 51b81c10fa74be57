-- The stored assignments after the newest landed records are merged into them.
WITH batch AS (
    SELECT id, updatedAt,
        CASE WHEN json_type(record, 'personId') LIKE '%INT'
            THEN try_cast(json_extract_string(record, 'personId') AS BIGINT) END AS personId,
        CASE WHEN json_type(record, 'projectId') LIKE '%INT'
            THEN try_cast(json_extract_string(record, 'projectId') AS BIGINT) END AS projectId,
        CASE WHEN json_type(record, 'roleId') LIKE '%INT'
            THEN try_cast(json_extract_string(record, 'roleId') AS BIGINT) END AS roleId,
        CASE WHEN json_type(record, 'minutesPerDay') LIKE '%INT'
            THEN try_cast(json_extract_string(record, 'minutesPerDay') AS BIGINT) END AS minutesPerDay,
        CASE WHEN regexp_full_match(record ->> 'startDate', iso_date)
            THEN try_cast(record ->> 'startDate' AS DATE) END AS startDate,
        CASE WHEN regexp_full_match(record ->> 'endDate', iso_date)
            THEN try_cast(record ->> 'endDate' AS DATE) END AS endDate,
        CASE WHEN regexp_full_match(record ->> 'createdAt', iso_instant)
            THEN try_cast(record ->> 'createdAt' AS TIMESTAMPTZ) END AS createdAt,
        CASE WHEN json_type(record, 'note') = 'VARCHAR' THEN json_extract_string(record, 'note') END AS note,
        CASE WHEN json_type(record, 'isBillable') = 'BOOLEAN' THEN (record ->> 'isBillable') = 'true' END AS isBillable,
        CASE WHEN json_type(record, 'tags') = 'ARRAY' THEN list_transform(json_extract(record, '$.tags[*]'),
            lambda tag: CASE WHEN json_type(tag) = 'OBJECT' THEN {
                'id': CASE WHEN json_type(tag, 'id') LIKE '%INT'
                    THEN try_cast(json_extract_string(tag, 'id') AS BIGINT) END,
                'name': CASE WHEN json_type(tag, 'name') = 'VARCHAR' THEN json_extract_string(tag, 'name') END
            } END) END AS tags
    FROM planner_records, constants
    WHERE endpoint = 'assignments' AND id IS NOT NULL AND extract_no = (SELECT max(extract_no) FROM collection_pages)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, arrival) = 1
)
SELECT t.*, NULL::BIGINT AS roleId, NULL::BOOLEAN AS isBillable, NULL AS tags, NULL::TIMESTAMPTZ AS createdAt
FROM stored_assignments t ANTI JOIN batch USING (id)
UNION ALL BY NAME
SELECT b.*, t.legacyCode FROM batch b LEFT JOIN stored_assignments t USING (id)

-- The people records of all pulls, aligned by field name.
SELECT extract_no, id,
    CASE WHEN json_type(record, 'email') = 'VARCHAR' THEN json_extract_string(record, 'email') END AS email,
    CASE WHEN json_type(record, 'teamId') LIKE '%INT'
        THEN try_cast(json_extract_string(record, 'teamId') AS BIGINT) END AS teamId,
    CASE WHEN json_type(record, 'managerId') LIKE '%INT'
        THEN try_cast(json_extract_string(record, 'managerId') AS BIGINT) END AS managerId,
    CASE WHEN json_type(record, 'desk') = 'VARCHAR' THEN json_extract_string(record, 'desk') END AS desk,
    CASE WHEN json_type(record, 'skills') = 'ARRAY' THEN json_array_length(record, 'skills')::BIGINT END AS skill_count,
    updatedAt
FROM planner_records WHERE endpoint = 'people'

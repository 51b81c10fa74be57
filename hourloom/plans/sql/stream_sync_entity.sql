-- The people table once every planner response has arrived: each column is from the last pull that had it.
WITH seen AS (
    SELECT * FROM planner_records WHERE endpoint = 'people' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, extract_no ORDER BY updatedAt DESC NULLS LAST, arrival) = 1
),
layouts AS (SELECT extract_no, list(field) AS fields FROM field_kinds WHERE endpoint = 'people' GROUP BY extract_no)
SELECT id, max(extract_no) AS extract_no,
    arg_max_null(CASE WHEN json_type(record, 'firstName') = 'VARCHAR' THEN json_extract_string(record, 'firstName') END,
        extract_no) FILTER ('firstName' IN fields) AS firstName,
    arg_max_null(CASE WHEN json_type(record, 'lastName') = 'VARCHAR' THEN json_extract_string(record, 'lastName') END,
        extract_no) FILTER ('lastName' IN fields) AS lastName,
    arg_max_null(CASE WHEN json_type(record, 'email') = 'VARCHAR' THEN json_extract_string(record, 'email') END,
        extract_no) FILTER ('email' IN fields) AS email,
    arg_max_null(CASE WHEN json_type(record, 'teamId') LIKE '%INT'
        THEN try_cast(json_extract_string(record, 'teamId') AS BIGINT) END,
        extract_no) FILTER ('teamId' IN fields) AS teamId,
    arg_max_null(CASE WHEN json_type(record, 'managerId') LIKE '%INT'
        THEN try_cast(json_extract_string(record, 'managerId') AS BIGINT) END,
        extract_no) FILTER ('managerId' IN fields) AS managerId,
    arg_max_null(CASE WHEN json_type(record, 'isArchived') = 'BOOLEAN' THEN (record ->> 'isArchived') = 'true' END,
        extract_no) FILTER ('isArchived' IN fields) AS isArchived,
    arg_max_null(CASE WHEN json_type(record, 'desk') = 'VARCHAR' THEN json_extract_string(record, 'desk') END,
        extract_no) FILTER ('desk' IN fields) AS desk,
    arg_max_null(updatedAt,
        extract_no) FILTER ('updatedAt' IN fields) AS updatedAt
FROM seen JOIN layouts USING (extract_no) GROUP BY id

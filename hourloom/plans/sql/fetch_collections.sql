-- How each chain of cursors ends when every request is tried at most five times.
WITH RECURSIVE tries AS (
    SELECT *, row_number() OVER (PARTITION BY extract_no, endpoint, slice_no, request_cursor ORDER BY seq) AS attempt
    FROM parsed_responses WHERE source_kind = 'planner' QUALIFY attempt <= 5
),
requests AS (
    SELECT extract_no, endpoint, slice_no, request_cursor, good, attempt, record_count,
        nullif(CASE WHEN json_type(document, 'nextCursor') = 'VARCHAR'
            THEN json_extract_string(document, 'nextCursor') END, '') AS next_cursor
    FROM tries
    QUALIFY row_number() OVER (PARTITION BY extract_no, endpoint, slice_no, request_cursor
        ORDER BY good DESC, if(good, attempt, -attempt)) = 1
),
walk AS (
    SELECT *, []::VARCHAR[] AS requested FROM requests WHERE request_cursor IS NULL
    UNION ALL
    SELECT r.*, list_append(w.requested, r.request_cursor)
    FROM walk w JOIN requests r USING (extract_no, endpoint, slice_no)
    WHERE r.request_cursor = w.next_cursor AND NOT list_contains(w.requested, w.next_cursor)
)
SELECT extract_no, endpoint, slice_no,
    CASE WHEN bool_or(good AND next_cursor IS NULL) THEN 'complete'
        WHEN bool_or(list_contains(requested, next_cursor)) THEN 'loop' ELSE 'failed' END AS outcome,
    count(*) FILTER (good) AS pages, coalesce(sum(attempt), 0)::BIGINT AS attempts,
    coalesce(sum(record_count), 0)::BIGINT AS records
FROM (SELECT DISTINCT extract_no, endpoint, slice_no FROM collection_pages)
LEFT JOIN walk USING (extract_no, endpoint, slice_no)
GROUP BY extract_no, endpoint, slice_no

-- Per pull and table: how its slices ended, what the whole ones brought, and the rows stored afterwards.
WITH RECURSIVE tries AS (
    SELECT *, row_number() OVER (PARTITION BY source_kind, extract_no, endpoint, slice_no, request ORDER BY seq) AS try
    FROM (SELECT *, if(source_kind = 'tracker', nullif(page_no, 1)::VARCHAR, request_cursor) AS request
        FROM parsed_responses)
    QUALIFY try <= 5
),
answers AS (
    SELECT source_kind, extract_no, endpoint, slice_no, request, elements, CASE
        WHEN source_kind = 'tracker' THEN if(record_count < page_size, NULL, page_no + 1)::VARCHAR
        WHEN json_type(document, 'nextCursor') = 'VARCHAR' THEN nullif(document ->> 'nextCursor', '') END AS sequel
    FROM tries WHERE good
    QUALIFY try = min(try) OVER (PARTITION BY source_kind, extract_no, endpoint, slice_no, request)
),
walk AS (
    SELECT *, []::VARCHAR[] AS requested FROM answers WHERE request IS NULL
    UNION ALL
    SELECT a.*, list_append(w.requested, a.request)
    FROM walk w JOIN answers a USING (source_kind, extract_no, endpoint, slice_no)
    WHERE a.request = w.sequel AND NOT list_contains(w.requested, w.sequel)
),
slices AS (
    SELECT t.table_name, s.*, EXISTS (
        FROM walk w WHERE (w.source_kind, w.extract_no) = (s.source_kind, s.extract_no)
            AND (w.endpoint, w.slice_no) = (s.endpoint, s.slice_no)
            AND (sequel IS NULL OR list_contains(requested, sequel))) AS whole
    FROM (SELECT DISTINCT source_kind, extract_no, endpoint, slice_no FROM responses) s
    JOIN live_tables t
        ON if(t.is_tracker, s.source_kind = 'tracker', (s.source_kind, s.endpoint) = ('planner', t.endpoint))
),
keys AS (
    SELECT table_name, extract_no, CASE
        WHEN source_kind = 'planner'
        THEN if(json_type(record, 'id') LIKE '%INT', try_cast(record ->> 'id' AS BIGINT), NULL)::VARCHAR
        WHEN json_type(record, '_id') = 'VARCHAR' AND (record ->> '_id') <> '' THEN record ->> '_id'
        WHEN json_type(record, 'id') = 'VARCHAR' THEN record ->> 'id'
        WHEN NOT list_contains(json_keys(record), 'id') THEN '' END AS key
    FROM (SELECT table_name, source_kind, extract_no, unnest(elements) AS record
        FROM walk JOIN slices USING (source_kind, extract_no, endpoint, slice_no) WHERE whole)
    WHERE json_type(record) = 'OBJECT'
),
runs AS (
    SELECT extract_no, table_name, is_tracker, count(slice_no) AS slices, count(*) FILTER (NOT whole) AS failed_slices
    FROM (SELECT DISTINCT extract_no, table_name, is_tracker FROM page_pulls AS p(kind), live_tables)
    LEFT JOIN slices USING (extract_no, table_name) GROUP BY ALL
)
SELECT extract_no, table_name, slices, failed_slices,
    CASE failed_slices WHEN 0 THEN 'ok' WHEN slices THEN 'failed' ELSE 'partial' END AS outcome,
    (SELECT if(is_tracker, count(DISTINCT [key]), count(*)) FROM keys k
        WHERE k.table_name = r.table_name AND k.extract_no = r.extract_no) AS rows_processed,
    (SELECT if(count(*) > 0, count(DISTINCT key), NULL) FROM keys k
        WHERE k.table_name = r.table_name AND k.extract_no <= r.extract_no) AS target_rows,
    max(extract_no) FILTER (failed_slices = 0) OVER (PARTITION BY table_name ORDER BY extract_no) AS last_ok_extract
FROM runs r

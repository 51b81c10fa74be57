-- How each slice of the report ends when every page is tried at most five times.
WITH RECURSIVE tries AS (
    SELECT *, row_number() OVER (PARTITION BY extract_no, slice_no, page_no ORDER BY seq) AS attempt
    FROM parsed_responses WHERE source_kind = 'tracker' QUALIFY attempt <= 5
),
requests AS (
    SELECT extract_no, slice_no, page_no, good, attempt, record_count, record_count < page_size AS short FROM tries
    QUALIFY row_number() OVER (PARTITION BY extract_no, slice_no, page_no
        ORDER BY good DESC, if(good, attempt, -attempt)) = 1
),
walk AS (
    SELECT * FROM requests WHERE page_no = 1
    UNION ALL
    SELECT r.* FROM walk w JOIN requests r USING (extract_no, slice_no) WHERE r.page_no = w.page_no + 1 AND NOT w.short
),
slices AS (
    SELECT extract_no, slice_no, make_timestamp(epoch_us(min(pulled_at)))::DATE AS today FROM report_pages GROUP BY ALL
)
SELECT extract_no, slice_no, (today - 90) || 'T00:00:00.000Z' AS range_start, today || 'T23:59:59.999Z' AS range_end,
    if(bool_or(short), 'complete', 'failed') AS outcome, count(*) FILTER (good) AS pages,
    coalesce(sum(attempt), 0)::BIGINT AS attempts, coalesce(sum(record_count), 0)::BIGINT AS entries
FROM slices LEFT JOIN walk USING (extract_no, slice_no) GROUP BY extract_no, slice_no, today

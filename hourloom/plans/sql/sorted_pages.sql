-- The newest pull in order of start time, cut into pages of 1,000.
SELECT seq, place // 1000 + 1 AS page_no, place % 1000 AS pos, entry_id, start_time
FROM (
    SELECT *, row_number() OVER (ORDER BY start_time NULLS LAST, seq) - 1 AS place
    FROM facts WHERE extract_no = (SELECT max(extract_no) FROM time_entries)
)

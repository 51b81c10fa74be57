-- The first copy of each entry id in each pull.
SELECT extract_no, coalesce(nullif(_id, ''), id, '') AS entry_id, seq, billable, timeInterval.start AS start_text,
    timeInterval.duration AS duration, count(*) OVER same_id AS copies
FROM time_entries WINDOW same_id AS (PARTITION BY extract_no, coalesce(nullif(_id, ''), id, ''))
QUALIFY seq = min(seq) OVER same_id

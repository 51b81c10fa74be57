-- The overlapping pairs among each user's entries, found by comparing all of them.
WITH timed AS (SELECT * FROM current_entries WHERE user_id <> '' AND end_time > start_time)
SELECT a.entry_id AS first_entry_id, b.entry_id AS second_entry_id, user_id,
    (epoch_us(least(a.end_time, b.end_time)) - epoch_us(b.start_time)) // 1000000 AS overlap_seconds,
    a.is_billable AND b.is_billable AS both_billable
FROM timed a JOIN timed b USING (user_id)
WHERE b.start_time < a.end_time AND (a.start_time, a.entry_id) < (b.start_time, b.entry_id)

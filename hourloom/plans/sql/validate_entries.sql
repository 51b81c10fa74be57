-- Each rule that each raw entry breaks.
SELECT seq, rule_name, extract_no, entry_id
FROM (
    SELECT seq, f.extract_no, entry_id,
        entry_id = '' AS no_id,
        entry_id <> '' AND seq > min(seq) OVER (PARTITION BY f.extract_no, entry_id) AS repeated_id,
        user_id = '' OR user_email = '' AS no_user,
        start_time IS NULL AS bad_start,
        coalesce(timeInterval.end, '') = '' AS no_end,
        NOT no_end AND (end_time IS NULL OR end_time < start_time) AS bad_end,
        duration_seconds NOT BETWEEN 1 AND 86400 AS bad_duration,
        abs(timeInterval.duration::HUGEINT * 1000000 - (epoch_us(end_time) - epoch_us(start_time))) > 1000000
            AS duration_mismatch
    FROM facts f JOIN time_entries USING (seq)
)
UNPIVOT (broken FOR rule_name IN (no_id, repeated_id, no_user, bad_start, no_end, bad_end, bad_duration,
    duration_mismatch))
WHERE broken

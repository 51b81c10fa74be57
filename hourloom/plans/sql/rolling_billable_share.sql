-- Each user's daily seconds, with sums over the trailing 7 and 28 dates.
WITH days AS (
    SELECT user_id, date, sum(duration_seconds)::BIGINT AS seconds,
        coalesce(sum(duration_seconds) FILTER (is_billable), 0)::BIGINT AS billable_seconds
    FROM current_entries WHERE user_id <> '' AND date IS NOT NULL GROUP BY ALL
)
SELECT d.user_id, d.date, d.seconds, (sum(past.seconds) FILTER (past.date > d.date - 7))::BIGINT AS seconds_7d,
    sum(past.seconds)::BIGINT AS seconds_28d, sum(past.billable_seconds) / nullif(seconds_28d, 0) AS billable_share_28d
FROM days d JOIN days past ON past.user_id = d.user_id AND past.date BETWEEN d.date - 27 AND d.date
GROUP BY d.user_id, d.date, d.seconds

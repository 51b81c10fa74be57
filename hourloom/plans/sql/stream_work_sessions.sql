-- Each user's stretches of work with no gap above 15 minutes.
WITH timed AS (SELECT DISTINCT user_id, start_time, end_time FROM facts WHERE user_id <> '' AND end_time > start_time),
marked AS (
    SELECT *, epoch_us(start_time) - max(epoch_us(end_time)) OVER earlier > 15 * 60 * 1000000 AS opens FROM timed
    WINDOW earlier AS (PARTITION BY user_id
        ORDER BY start_time, end_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT user_id, min(start_time) AS session_start, max(end_time) AS session_end, count(*) AS intervals
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY start_time, end_time) AS session
    FROM marked)
GROUP BY user_id, session

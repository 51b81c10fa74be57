-- The entries more than five median deviations from their user's median duration.
WITH centred AS (
    SELECT entry_id, user_id, duration_seconds,
        median(duration_seconds::DOUBLE) OVER (PARTITION BY user_id) AS median_seconds
    FROM current_entries WHERE user_id <> '' AND duration_seconds > 0
),
spread AS (
    SELECT *, median(abs(duration_seconds - median_seconds)) OVER (PARTITION BY user_id) AS spread_seconds FROM centred
)
SELECT *, (duration_seconds - median_seconds) / nullif(spread_seconds, 0) AS score FROM spread WHERE abs(score) > 5

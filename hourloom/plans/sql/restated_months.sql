-- Each month's totals, worked out afresh as of every pull, where they differ from the pull before.
WITH as_of AS (
    SELECT p.extract_no, date_trunc('month', date)::DATE AS month_start, duration_seconds, is_billable
    FROM pulls p JOIN sightings s ON s.extract_no <= p.extract_no
    QUALIFY s.extract_no = max(s.extract_no) OVER (PARTITION BY p.extract_no, entry_id)
),
totals AS (
    SELECT month_start, extract_no, pulled_on, count(duration_seconds) AS entries,
        coalesce(sum(duration_seconds), 0)::BIGINT AS seconds,
        coalesce(sum(duration_seconds) FILTER (is_billable), 0)::BIGINT AS billable_seconds
    FROM (FROM pulls, (SELECT DISTINCT month_start FROM as_of WHERE month_start IS NOT NULL))
    LEFT JOIN as_of USING (extract_no, month_start) GROUP BY ALL
)
SELECT * EXCLUDE (pulled_on), entries - lag(entries, 1, 0) OVER history AS entries_change,
    seconds - lag(seconds, 1, 0) OVER history AS seconds_change,
    billable_seconds - lag(billable_seconds, 1, 0) OVER history AS billable_seconds_change,
    pulled_on > last_day(month_start) AND extract_no > (SELECT min(extract_no) FROM pulls) AS after_close
FROM totals WINDOW history AS (PARTITION BY month_start ORDER BY extract_no)
QUALIFY entries_change <> 0 OR seconds_change <> 0 OR billable_seconds_change <> 0

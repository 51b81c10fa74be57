-- Per team and month: who was employed on its eve and its last day, and who joined or left in between.
WITH calendar AS (
    SELECT day::DATE AS day FROM range(DATE '2023-12-31', DATE '2024-07-01', INTERVAL 1 DAY) days(day)
),
employed AS (
    SELECT DISTINCT personId, day
    FROM current_contracts JOIN calendar ON day BETWEEN startDate AND coalesce(endDate, DATE '9999-12-31')
    WHERE personId IS NOT NULL
),
steps AS (
    SELECT personId, day, date_trunc('month', day)::DATE AS month_start, bool_or(today) AS today,
        bool_or(NOT today) AS yesterday
    FROM (SELECT *, true AS today FROM employed UNION ALL SELECT personId, day + 1, false FROM employed)
    WHERE day BETWEEN '2024-01-01' AND '2024-06-30' GROUP BY personId, day
)
SELECT p.teamId AS team_id, month_start,
    count(*) FILTER (yesterday AND day = month_start) AS opening,
    count(*) FILTER (today AND NOT yesterday) AS joiners,
    count(*) FILTER (yesterday AND NOT today) AS leavers,
    count(*) FILTER (today AND day = last_day(day)) AS closing,
    count(*) FILTER (today) / day(last_day(month_start)) AS average_headcount,
    leavers / nullif(average_headcount, 0) AS turnover
FROM steps LEFT JOIN current_people p ON p.id = personId GROUP BY team_id, month_start

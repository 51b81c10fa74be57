-- The weeks of the first half year with an expected day that has no entry.
WITH expected AS (
    SELECT *, NOT EXISTS (FROM linked_entries WHERE plan_person_id = person_id AND date = day) AS missing
    FROM contract_days LEFT JOIN days_off USING (person_id, day)
    WHERE day <= DATE '2024-06-30' AND minutes > 0 AND whole_day IS NOT TRUE
)
SELECT person_id, week_start, count(*) AS expected_days, count(*) FILTER (missing) AS missing_days,
    (sum(minutes) FILTER (missing))::BIGINT AS missing_minutes, min(day) FILTER (missing) AS first_missing
FROM expected GROUP BY person_id, week_start HAVING missing_days > 0

-- The whole-day time offs that hold entries.
SELECT t.id AS time_off_id, personId AS person_id, kind, count(*) AS entries, count(DISTINCT date) AS days_worked,
    sum(duration_seconds)::BIGINT AS seconds,
    coalesce(sum(duration_seconds) FILTER (is_billable), 0)::BIGINT AS billable_seconds
FROM current_time_offs t JOIN linked_entries ON plan_person_id = personId AND date BETWEEN startDate AND endDate
WHERE minutesPerDay IS NULL AND duration_seconds > 0 GROUP BY ALL

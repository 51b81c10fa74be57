-- Billable time over contracted time less time off, per person and month of the first half year.
WITH capacity AS (
    SELECT person_id, date_trunc('month', day)::DATE AS month_start,
        sum(if(whole_day, 0, greatest(minutes - coalesce(minutes_off, 0), 0))) AS available
    FROM contract_days LEFT JOIN days_off USING (person_id, day) WHERE day <= DATE '2024-06-30'
    GROUP BY 1, 2 HAVING available > 0
),
logged AS (
    SELECT plan_person_id AS person_id, date_trunc('month', date)::DATE AS month_start,
        sum(duration_seconds) AS seconds, sum(duration_seconds) FILTER (is_billable) AS billed
    FROM linked_entries WHERE person_matched_by_email AND date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    GROUP BY 1, 2
)
SELECT person_id, month_start, coalesce(available, 0)::BIGINT AS capacity_minutes,
    coalesce(seconds, 0)::BIGINT AS logged_seconds,
    coalesce(billed, 0)::BIGINT AS billable_seconds, billable_seconds / (60 * available) AS utilization
FROM capacity FULL JOIN logged USING (person_id, month_start)

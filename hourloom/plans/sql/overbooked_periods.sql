-- The unbroken runs of workdays with more assigned than contracted.
SELECT person_id, min(day) AS first_date, max(day) AS last_date, count(*) AS workdays,
    sum(load - minutes)::BIGINT AS excess_minutes, max(load)::BIGINT AS peak_minutes
FROM (
    SELECT *, workday_no - row_number() OVER (PARTITION BY person_id ORDER BY day) AS run
    FROM contract_days JOIN daily_loads USING (person_id, day) WHERE load > minutes
)
GROUP BY person_id, run

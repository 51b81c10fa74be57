-- Each pull's raw hours beside the hours left after rounding each entry and dropping repeats.
WITH sums AS (
    SELECT extract_no, printf('%.2f', sum(duration_seconds) / 3600)::DECIMAL(18, 2) AS raw,
        sum(duration_hours::DECIMAL(18, 2)) FILTER (kept) AS fact,
        coalesce(sum(duration_hours::DECIMAL(18, 2)) FILTER (kept AND is_billable), 0) AS billed,
        count(*) FILTER (NOT kept) AS dropped_rows,
        coalesce(sum(duration_seconds) FILTER (NOT kept), 0)::BIGINT AS dropped_seconds
    FROM (SELECT *, seq = min(seq) OVER (PARTITION BY extract_no, entry_id) AS kept FROM facts) GROUP BY extract_no
)
SELECT extract_no, raw::DOUBLE AS raw_hours, fact::DOUBLE AS fact_hours, billed::DOUBLE AS billable_hours,
    (fact - billed)::DOUBLE AS non_billable_hours, dropped_rows, dropped_seconds,
    (fact - raw)::DOUBLE AS gap_hours, abs(fact - raw) > 0.10 AS flagged
FROM sums

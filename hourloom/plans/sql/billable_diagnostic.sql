-- Per pull of landed pages: the raw billable flag beside the fact's, and the hours by either.
SELECT extract_no, count(*) AS entries, count(*) FILTER (billable) AS flag_true,
    count(*) FILTER ('billable' IN present_keys AND billable IS NOT TRUE) AS flag_other,
    count(*) FILTER ('billable' NOT IN present_keys) AS flag_absent,
    count(*) FILTER (is_billable) AS fact_true, count(*) FILTER (NOT is_billable) AS fact_false,
    coalesce(sum(duration_hours::DECIMAL(18, 2)), 0)::DOUBLE AS fact_hours,
    coalesce(sum(duration_hours::DECIMAL(18, 2)) FILTER (is_billable), 0)::DOUBLE AS fact_billable_hours,
    coalesce(sum(duration_hours::DECIMAL(18, 2)) FILTER (is_billable IS NOT TRUE), 0)::DOUBLE
        AS fact_non_billable_hours,
    printf('%.2f', coalesce(sum(duration_seconds) FILTER (billable), 0) / 3600)::DOUBLE + 0 AS raw_billable_hours,
    printf('%.2f', coalesce(sum(duration_seconds) FILTER (billable IS NOT TRUE), 0) / 3600)::DOUBLE + 0
        AS raw_non_billable_hours
FROM record_facts GROUP BY extract_no

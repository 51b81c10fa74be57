-- Every raw entry as an unlinked fact.
SELECT * EXCLUDE (extract_no, pulled_at, billable) FROM facts

-- The stored entry table, emptied and reloaded from the newest typed pull.
SELECT * FROM stored_entries WHERE NOT EXISTS (FROM time_entries)
UNION ALL BY NAME
SELECT * EXCLUDE (seq, extract_no, pulled_at, billable) FROM linked_entries
WHERE extract_no = (SELECT max(extract_no) FROM time_entries)

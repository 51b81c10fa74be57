-- The linked entry table once every raw entry has arrived.
SELECT * EXCLUDE (seq, extract_no, pulled_at, billable), extract_no, seq FROM linked_entries

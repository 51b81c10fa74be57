-- Every record of the tracker's pages, typed, with the keys it had.
SELECT extract_no, slice_no, page_no, pos, _id, id, description, userEmail, projectName, billable, billableAmount,
    timeInterval.start AS start_text, timeInterval.end AS end_text, timeInterval.duration AS duration,
    coalesce(array_to_string(list_sort(present_keys), ','), '') AS present_keys
FROM tracker_records

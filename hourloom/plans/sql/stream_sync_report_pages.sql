-- The entry table once every tracker response has arrived.
SELECT entry_id, extract_no, user_id, user_email, project_id, project_name, date, start_time, duration_seconds,
    duration_hours, is_billable, billable_amount, description, updatedAt
FROM record_facts WHERE entry_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY extract_no DESC, arrival) = 1

-- Each pull's first billable and first non-billable entry, raw and flattened.
SELECT t.extract_no, t.billable, seq, userName, projectName, billableAmount, timeInterval.duration AS duration,
    user_name, project_name, billable_amount, duration_hours
FROM time_entries t JOIN facts USING (seq) WHERE t.billable IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY t.extract_no, t.billable)

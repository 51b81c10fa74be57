-- The stored entry table by day, after the first quarter's current entries are merged into it.
WITH batch AS (
    SELECT * FROM linked_entries
    WHERE make_timestamp(epoch_us(start_time))::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
),
merged AS (
    SELECT date, duration_seconds, plan_person_id IS NOT NULL AND plan_project_id IS NOT NULL AS linked,
        EXISTS (FROM stored_entries s WHERE s.entry_id = batch.entry_id) AS existed
    FROM batch
    UNION ALL
    SELECT date, duration_seconds, false, NULL FROM deduplicated_entries ANTI JOIN batch USING (entry_id)
)
SELECT date, count(*) AS entries, count(*) FILTER (NOT existed) AS inserted, count(*) FILTER (existed) AS updated,
    count(*) FILTER (linked) AS linked_entries, coalesce(sum(duration_seconds), 0)::BIGINT AS seconds
FROM merged GROUP BY date

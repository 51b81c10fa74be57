-- Per user, the entries first seen after an earlier pull had passed their date.
WITH firsts AS (
    SELECT * FROM sightings WHERE entry_id <> '' QUALIFY extract_no = min(extract_no) OVER (PARTITION BY entry_id)
)
SELECT user_id, count(*) AS new_entries, count(*) FILTER (date < cutoff.pulled_on) AS late_entries,
    coalesce(sum(duration_seconds) FILTER (date < cutoff.pulled_on), 0)::BIGINT AS late_seconds,
    max(cutoff.pulled_on - date) FILTER (date < cutoff.pulled_on) AS max_days_late
FROM firsts JOIN pulls own USING (extract_no) JOIN pulls cutoff ON cutoff.extract_no = own.previous_no
GROUP BY user_id

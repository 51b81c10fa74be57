-- What each folder of the export must hold.
SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS entry_month, is_billable, count(*) AS entries,
    sum(duration_seconds)::BIGINT AS seconds,
    count(*) FILTER (person_matched_by_email AND project_matched_by_name) AS linked_entries,
    sum(length(description))::BIGINT AS description_chars, sum(len(tags))::BIGINT AS tag_count
FROM linked_entries GROUP BY ALL

-- Time and people per tag and month.
WITH named AS (SELECT *, list_distinct(list_filter(tags, lambda tag: tag <> '')) AS names FROM current_entries)
SELECT tag_name, date_trunc('month', date)::DATE AS month_start, count(*) AS entries,
    count(DISTINCT nullif(user_id, '')) AS users, sum(duration_seconds)::BIGINT AS seconds,
    coalesce(sum(duration_seconds) FILTER (is_billable), 0)::BIGINT AS billable_seconds
FROM (SELECT *, unnest(if(len(names) = 0, [NULL], names)) AS tag_name FROM named) GROUP BY ALL

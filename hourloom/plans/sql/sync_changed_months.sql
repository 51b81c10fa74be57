-- Per pull and month: what merging the pull changes there, and what the month holds afterwards.
WITH versions AS (
    SELECT *, lag(fact) OVER own AS old_fact, lag(entry_month) OVER own AS old_month,
        lead(extract_no) OVER own AS replaced_in
    FROM (
        SELECT *, coalesce(strftime(date, '%Y-%m'), 'unknown') AS entry_month,
            row(*COLUMNS(* EXCLUDE (seq, extract_no, pulled_at, billable))) AS fact
        FROM linked_facts WHERE seq IN (SELECT seq FROM sightings)
    )
    WINDOW own AS (PARTITION BY entry_id ORDER BY extract_no)
),
terms AS (
    SELECT extract_no, entry_month, CASE WHEN old_month IS NULL THEN 'inserted'
        WHEN old_month <> entry_month THEN 'moved_in' WHEN fact IS DISTINCT FROM old_fact THEN 'edited' END AS kind
    FROM versions
    UNION ALL BY NAME
    SELECT extract_no, old_month AS entry_month, 'moved_out' AS kind
    FROM versions WHERE old_month <> versions.entry_month
    UNION ALL BY NAME
    SELECT p.extract_no, entry_month, 'stored' AS kind, duration_seconds,
        plan_person_id IS NOT NULL AND plan_project_id IS NOT NULL AS linked
    FROM pulls p JOIN versions v ON v.extract_no <= p.extract_no AND (replaced_in > p.extract_no) IS NOT FALSE
)
SELECT extract_no, entry_month,
    count(*) FILTER (kind = 'inserted') AS inserted, count(*) FILTER (kind = 'edited') AS edited,
    count(*) FILTER (kind = 'moved_in') AS moved_in, count(*) FILTER (kind = 'moved_out') AS moved_out,
    inserted + edited + moved_in + moved_out > 0 AS rewritten, count(*) FILTER (kind = 'stored') AS entries,
    coalesce(sum(duration_seconds), 0)::BIGINT AS seconds, count(*) FILTER (linked) AS linked_entries
FROM terms GROUP BY extract_no, entry_month

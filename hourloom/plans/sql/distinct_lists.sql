-- Each pull's distinct users and projects, numbered in sorted order.
SELECT *, row_number() OVER (PARTITION BY extract_no, kind ORDER BY item) - 1 AS item_no
FROM (
    SELECT extract_no, 'user' AS kind, lower(userEmail) AS item FROM time_entries
    UNION SELECT extract_no, 'project', projectName FROM time_entries
)
WHERE item <> ''

-- The first ten stored entries, beside the number of all.
SELECT row_number() OVER () AS row_no, (SELECT count(*) FROM stored_entries) AS total_rows, *
FROM (SELECT * FROM stored_entries ORDER BY ALL NULLS LAST LIMIT 10)

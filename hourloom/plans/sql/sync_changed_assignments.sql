-- Per pull: the assignments that merging it inserts, edits and leaves as they are, and the rows stored afterwards.
WITH versions AS (
    SELECT extract_no, record, lag(record) OVER own AS old_record, row_number() OVER own = 1 AS is_new
    FROM (
        SELECT extract_no, id, row(*COLUMNS(* EXCLUDE (seq, extract_no))) AS record FROM assignments
        WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY extract_no, id ORDER BY updatedAt DESC NULLS LAST, seq) = 1
    )
    WINDOW own AS (PARTITION BY id ORDER BY extract_no)
)
SELECT extract_no, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (NOT is_new AND record IS DISTINCT FROM old_record) AS edited,
    count(*) FILTER (NOT is_new AND record IS NOT DISTINCT FROM old_record) AS unchanged,
    sum(inserted) OVER (ORDER BY extract_no)::BIGINT AS stored_rows
FROM (SELECT DISTINCT extract_no FROM assignments) LEFT JOIN versions USING (extract_no) GROUP BY extract_no

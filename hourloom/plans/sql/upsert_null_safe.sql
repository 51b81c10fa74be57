-- The earlier raw entries after the newest pull is merged into them by the nullable _id.
WITH target AS (SELECT * FROM time_entries WHERE extract_no < (SELECT max(extract_no) FROM time_entries)),
batch AS (
    SELECT * FROM time_entries WHERE extract_no = (SELECT max(extract_no) FROM time_entries) AND _id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY id DESC NULLS LAST, seq) = 1
)
SELECT _id, id, seq, extract_no, userId, projectId, billable, billableAmount, description
FROM (SELECT * FROM target ANTI JOIN batch USING (_id) UNION ALL SELECT b.* FROM batch b LEFT JOIN target USING (_id))

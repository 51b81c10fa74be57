-- The stored assignments after the newest version of every landed one is merged into them.
WITH batch AS (
    SELECT * EXCLUDE (seq, extract_no) FROM assignments WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, seq) = 1
)
SELECT t.*, NULL::BIGINT AS roleId, NULL::BOOLEAN AS isBillable, NULL AS tags, NULL::TIMESTAMPTZ AS createdAt
FROM stored_assignments t ANTI JOIN batch USING (id)
UNION ALL BY NAME
SELECT b.*, t.legacyCode FROM batch b LEFT JOIN stored_assignments t USING (id)

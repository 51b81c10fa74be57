-- The place in its pull of each repeated entry, and of its first copy.
SELECT extract_no, entry_id, min(place) OVER (PARTITION BY extract_no, entry_id) AS first_index,
    place AS duplicate_index
FROM (SELECT *, row_number() OVER (PARTITION BY extract_no ORDER BY seq) - 1 AS place FROM facts)
QUALIFY place > first_index

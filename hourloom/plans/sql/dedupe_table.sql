-- The stored entries with one row per id, if any id was repeated.
SELECT * FROM deduplicated_entries

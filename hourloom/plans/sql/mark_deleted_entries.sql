-- The stored entries, marked where their unit's newest pull is whole, covers their start and does not list them.
SELECT * FROM marked_entries

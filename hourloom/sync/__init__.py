"""Load batches into warehouse tables, either one table at a time or for a whole manifest."""

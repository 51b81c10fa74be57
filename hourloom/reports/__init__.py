"""Reports on synced data. Inputs must be deduplicated to one fact row per entry and one planner row per id."""

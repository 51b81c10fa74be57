"""Time entries: flattened facts, planner lookups and pre-load validation."""

-- The planner id for each email and project name of the newest pull.
SELECT kind, lookup_key, plan_id, candidate_ids FROM lookups_per_pull WHERE is_newest

-- Accounts grouped by the transitive closure of sharing an email.
WITH RECURSIVE held AS (
    SELECT 'tracker:' || userId AS account, nullif(regexp_replace(lower(userEmail), padding, '', 'g'), '') AS email
    FROM (SELECT DISTINCT userId, userEmail FROM time_entries), constants WHERE userId <> ''
    UNION SELECT 'plan:' || id, nullif(lookup_key, '') FROM planner_keys WHERE kind = 'person' AND id <> 0
),
reach AS (
    SELECT account, account AS other FROM held
    UNION
    SELECT r.account, b.account FROM reach r JOIN held a ON a.account = r.other JOIN held b ON b.email = a.email
)
SELECT r.account, min(other) AS identity_id, count(DISTINCT other) FILTER (other LIKE 'tracker:%') AS tracker_accounts,
    count(DISTINCT other) FILTER (other LIKE 'plan:%') AS plan_accounts, count(DISTINCT email) AS emails
FROM reach r JOIN held h ON h.account = r.other GROUP BY r.account

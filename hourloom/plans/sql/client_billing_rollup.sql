-- Revenue, cost and margin by client, project and month, with subtotals.
WITH sums AS (
    SELECT CASE grouping(client_id, project_id, month_start)
            WHEN 0 THEN 'month' WHEN 1 THEN 'project' WHEN 3 THEN 'client' ELSE 'total' END AS summary_level,
        client_id, project_id, month_start, count(*) AS entries,
        coalesce(sum(duration_seconds) FILTER (is_billable), 0)::BIGINT AS billable_seconds,
        coalesce(sum(billable_amount::DECIMAL(18, 2)) FILTER (is_billable), 0) AS revenue,
        coalesce(sum(cost_amount::DECIMAL(18, 2)), 0) AS cost
    FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM current_entries)
    GROUP BY ROLLUP (client_id, project_id, month_start)
)
SELECT * REPLACE (revenue::DOUBLE AS revenue, cost::DOUBLE AS cost), (revenue - cost)::DOUBLE AS margin,
    (revenue - cost)::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_rate
FROM sums

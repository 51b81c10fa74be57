-- Each project's billed amount per day and to date, against its budget.
WITH days AS (
    SELECT plan_project_id AS project_id, date, sum(billable_amount::DECIMAL(18, 2))::DOUBLE AS billed,
        (sum(sum(billable_amount::DECIMAL(18, 2))) OVER (PARTITION BY plan_project_id ORDER BY date))::DOUBLE
            AS billed_to_date
    FROM linked_entries WHERE is_billable AND plan_project_id IS NOT NULL AND date IS NOT NULL
    GROUP BY plan_project_id, date
)
SELECT days.*, budget, if(budget > 0, billed_to_date / budget, NULL) AS budget_used,
    date IS NOT DISTINCT FROM min(date) FILTER (budget > 0 AND billed_to_date > budget)
        OVER (PARTITION BY project_id) AS first_overrun
FROM days JOIN current_projects ON id = project_id

-- Planned demand and contracted supply per role and week of the year.
WITH sides AS (
    SELECT role_id, week_start, minutes AS demand, 0 AS supply, if(isBillable, minutes, 0) AS billed FROM assigned_days
    UNION ALL SELECT role_id, week_start, 0, minutes, 0 FROM contract_days WHERE minutes > 0
)
SELECT role_id, week_start, name AS role_name, sum(demand)::BIGINT AS demand_minutes,
    sum(supply)::BIGINT AS supply_minutes,
    greatest(demand_minutes - supply_minutes, 0) AS shortfall_minutes,
    sum(billed) / 60 * standardRate AS planned_revenue
FROM sides LEFT JOIN job_roles ON id = role_id GROUP BY role_id, week_start, name, standardRate

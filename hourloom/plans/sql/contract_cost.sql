-- Each entry's cost at the rate of the work contract in force on its date.
SELECT entry_id, plan_person_id, date, c.id AS contract_id, costPerHour AS cost_per_hour,
    duration_seconds / 3600 * costPerHour AS contract_cost, cost_amount
FROM linked_entries
LEFT JOIN current_contracts c
    ON personId = plan_person_id AND date BETWEEN startDate AND coalesce(endDate, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY startDate DESC, c.id DESC) = 1

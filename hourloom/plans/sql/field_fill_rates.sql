-- The share of each pull's records in which a field has a value, and its change.
SELECT endpoint, extract_no, field AS field_name, records, filled, filled / records AS fill_rate,
    fill_rate - lag(fill_rate) OVER (PARTITION BY endpoint, field ORDER BY extract_no) AS change,
    (change <= -0.25) IS TRUE AS alarming
FROM field_kinds
JOIN (SELECT endpoint, extract_no, count(*) AS records FROM planner_records GROUP BY ALL) USING (endpoint, extract_no)

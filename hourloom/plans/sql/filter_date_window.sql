-- The entries that start in the 91 UTC days ending with the last pull.
SELECT seq, entry_id, start_time, (today - 90) || 'T00:00:00.000Z' AS range_start,
    today || 'T23:59:59.999Z' AS range_end
FROM facts, (SELECT max(pulled_on) AS today FROM pulls)
WHERE make_timestamp(epoch_us(start_time))::DATE BETWEEN today - 90 AND today

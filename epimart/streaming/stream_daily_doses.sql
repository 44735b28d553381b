SELECT location, given_at::DATE AS date,
    count(DISTINCT dose_id) AS doses,
    count(DISTINCT dose_id) FILTER (received_at > given_at + INTERVAL 72 HOURS) AS late_doses
FROM dose_records
WHERE given_at IS NOT NULL
GROUP BY ALL

WITH doses AS (
    SELECT DISTINCT dose_id, location, given_at::DATE AS date,
        received_at::DATE - given_at::DATE AS delay,
        max(given_at::DATE) OVER () - given_at::DATE AS age
    FROM dose_records
    WHERE given_at IS NOT NULL
), days AS (
    SELECT location, date, age, count(*) AS reported_doses
    FROM doses
    WHERE delay <= age
    GROUP BY ALL
), corrected AS (
    SELECT location, date, reported_doses, (
        SELECT coalesce(nullif(avg((settled.delay <= days.age)::INT), 0), 1)
        FROM doses AS settled
        WHERE settled.age >= 21 AND settled.delay <= 21
    ) AS completeness
    FROM days
)
SELECT *, reported_doses / completeness AS estimated_doses FROM corrected

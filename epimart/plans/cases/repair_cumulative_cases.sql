WITH days AS ($place_days), repaired AS (
    SELECT *, (
        SELECT min(confirmed) FROM days
        WHERE place = today.place AND report_date >= today.report_date
    ) AS repaired_confirmed
    FROM days AS today
)
SELECT country_region, province_state, admin2, report_date,
    confirmed AS reported_confirmed,
    repaired_confirmed,
    repaired_confirmed - lag(repaired_confirmed) OVER (PARTITION BY place ORDER BY report_date)
        AS new_confirmed
FROM repaired

WITH days AS ($place_days)
SELECT today.* EXCLUDE (place),
    earlier.confirmed AS confirmed_week_before,
    if(earlier.confirmed > 0, today.confirmed / earlier.confirmed, NULL) AS growth_factor,
    if(growth_factor > 1, 7 / log2(growth_factor), NULL) AS doubling_days
FROM days AS today
LEFT JOIN days AS earlier
    ON earlier.place = today.place AND earlier.report_date = today.report_date - 7

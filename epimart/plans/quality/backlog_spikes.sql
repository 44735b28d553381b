SELECT * EXCLUDE (place), median(new_cases::DOUBLE) OVER recent AS baseline
FROM ($new_cases_by_place)
WINDOW recent AS (
    PARTITION BY place ORDER BY report_date
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY count(*) OVER recent >= 7 AND new_cases >= 50 AND new_cases > 5 * baseline

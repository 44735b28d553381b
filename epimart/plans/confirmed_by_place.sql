-- Each place's greatest count on every day that has one.
SELECT country_region, province_state, admin2, report_date, max(confirmed) AS confirmed
FROM global_cases
WHERE confirmed IS NOT NULL
GROUP BY ALL

WITH places AS (
    SELECT country_region, province_state, admin2,
        max(last_update) AS last_update,
        max(report_date) AS last_report_date,
        count(DISTINCT report_date) AS days_reported
    FROM global_cases
    GROUP BY ALL
)
SELECT *, ((max(last_update) OVER ())::DATE - last_update::DATE)::INTEGER AS days_behind FROM places

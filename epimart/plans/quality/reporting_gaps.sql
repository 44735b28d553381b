WITH places AS (
    SELECT country_region, province_state, admin2, list(report_date) AS reported,
        generate_series(min(report_date), max(max(report_date)) OVER (), INTERVAL 1 DAY) AS expected
    FROM global_cases
    GROUP BY country_region, province_state, admin2
), missed AS (
    SELECT *, day - row_number() OVER (
        PARTITION BY country_region, province_state, admin2 ORDER BY day
    )::INTEGER AS gap
    FROM (SELECT *, unnest(expected)::DATE AS day FROM places)
    WHERE NOT list_contains(reported, day)
)
SELECT country_region, province_state, admin2, min(day) AS gap_start, max(day) AS gap_end,
    count(*)::INTEGER AS missing_days, bool_or(day = expected[-1]) AS is_open
FROM missed
GROUP BY country_region, province_state, admin2, gap

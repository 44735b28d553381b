WITH reports AS (
    SELECT country_region, to_json([country_region, province_state, admin2])::VARCHAR AS place,
        report_date AS date, max(confirmed) AS confirmed, max(deaths) AS deaths
    FROM global_cases
    WHERE country_region IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT country_region, place,
        unnest(generate_series(min(date), max(max(date)) OVER (), INTERVAL 1 DAY))::DATE AS date
    FROM reports
    GROUP BY country_region, place
), totals AS (
    SELECT country_region, date,
        coalesce(sum(confirmed), 0)::BIGINT AS confirmed,
        coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM calendar
    ASOF LEFT JOIN (SELECT place, date, confirmed FROM reports WHERE confirmed IS NOT NULL)
        USING (place, date)
    ASOF LEFT JOIN (SELECT place, date, deaths FROM reports WHERE deaths IS NOT NULL)
        USING (place, date)
    GROUP BY ALL
), changes AS (
    SELECT *,
        confirmed - lag(confirmed) OVER days AS new_confirmed,
        deaths - lag(deaths) OVER days AS new_deaths
    FROM totals
    WINDOW days AS (PARTITION BY country_region ORDER BY date)
)
SELECT *,
    avg(new_confirmed) OVER (PARTITION BY country_region ORDER BY date ROWS 6 PRECEDING)
        AS new_confirmed_7day
FROM changes

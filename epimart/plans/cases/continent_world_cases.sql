WITH days AS (
    SELECT continent, location, date, max(new_cases) AS new_cases, max(new_deaths) AS new_deaths
    FROM combined_daily
    WHERE location IS NOT NULL AND date IS NOT NULL
        AND (iso_code = 'OWID_ZZZ' OR NOT starts_with(iso_code, 'OWID_'))
    GROUP BY ALL
)
SELECT if(grouping(continent) = 0, 'continent', 'world') AS level, continent, date,
    sum(new_cases)::BIGINT AS new_cases, sum(new_deaths)::BIGINT AS new_deaths
FROM days
GROUP BY date, ROLLUP (continent)

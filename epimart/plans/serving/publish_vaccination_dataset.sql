WITH sent AS (
    SELECT * EXCLUDE (total_boosters) FROM ($consolidate_country_files)
), merged AS (
    SELECT * FROM sent
    UNION ALL
    SELECT * FROM country_vaccinations ANTI JOIN sent USING (location, date)
)
SELECT * FROM (
    WITH country_vaccinations AS (SELECT * FROM merged),
    observed AS (SELECT location, count(*) AS observed_days FROM ($observations) GROUP BY ALL),
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY location) AS table_days
        FROM ($build_vaccinations_table)
        QUALIFY date = max(date) OVER (PARTITION BY location)
    )
    SELECT location, vaccines, last_observation_date, observed_days,
        coalesce(table_days, 0) AS table_days,
        total_vaccinations, total_vaccinations_per_hundred, daily_vaccinations
    FROM ($location_summary) JOIN observed USING (location) LEFT JOIN latest USING (location)
)

WITH records AS (SELECT * FROM dose_records), persons AS (
    SELECT *,
        CASE
            WHEN age IS NULL OR age < 0 OR age > 120 THEN 'unknown'
            WHEN age < 18 THEN '0-17'
            WHEN age < 25 THEN '18-24'
            WHEN age < 50 THEN '25-49'
            WHEN age < 65 THEN '50-64'
            WHEN age < 80 THEN '65-79'
            ELSE '80+'
        END AS age_group
    FROM ($numbered_doses)
    WHERE dose_no = 1
)
SELECT location, age_group,
    count(*) AS people_vaccinated,
    count(*) FILTER (dose_count >= course_length) AS people_fully_vaccinated,
    people_fully_vaccinated / people_vaccinated AS completion_share
FROM persons
GROUP BY location, age_group

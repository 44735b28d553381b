WITH days AS (
    SELECT *, max(date) OVER (PARTITION BY location) AS last_date
    FROM ($observations)
    WHERE people_vaccinated IS NOT NULL
)
SELECT location, last_date, count(*) AS points,
    if(points > 1, regr_slope(people_vaccinated, date - last_date), NULL) AS people_per_day,
    avg(people_vaccinated) + people_per_day * (30 - avg(date - last_date)) AS projected_people
FROM days
WHERE date >= last_date - 27
GROUP BY location, last_date

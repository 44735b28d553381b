WITH days AS (
    SELECT location, date, max(new_cases) AS cases, max(new_deaths) AS deaths
    FROM combined_daily
    GROUP BY ALL
)
SELECT a.location, (b.date - a.date)::INTEGER AS lag_days, count(*) AS pairs,
    if(count(DISTINCT a.cases) > 1 AND count(DISTINCT b.deaths) > 1, corr(a.cases, b.deaths), NULL)
        AS correlation
FROM days AS a JOIN days AS b ON b.location = a.location AND b.date - a.date BETWEEN 0 AND 21
WHERE a.cases IS NOT NULL AND b.deaths IS NOT NULL
GROUP BY a.location, lag_days
HAVING count(*) >= 14

WITH rates AS (
    SELECT location, date, max(new_cases_smoothed_per_million) AS rate
    FROM combined_daily
    WHERE location IS NOT NULL AND date IS NOT NULL AND isfinite(new_cases_smoothed_per_million)
    GROUP BY ALL
), high_days AS (
    SELECT *, date - row_number() OVER (PARTITION BY location ORDER BY date)::INTEGER AS episode
    FROM rates
    WHERE rate >= 150
)
SELECT location, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS length_days,
    first(date ORDER BY rate DESC, date) AS peak_date, max(rate) AS peak_rate
FROM high_days
GROUP BY location, episode
HAVING count(*) >= 7

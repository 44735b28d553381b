WITH days AS (
    SELECT location, date, string_agg(vaccine, ', ' ORDER BY vaccine) AS vaccines
    FROM ($listed_vaccines)
    GROUP BY ALL
), changes AS (
    SELECT * FROM days
    QUALIFY vaccines IS DISTINCT FROM lag(vaccines) OVER (PARTITION BY location ORDER BY date)
)
SELECT location, row_number() OVER versions::INTEGER AS version, vaccines,
    date AS valid_from, lead(date) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY location ORDER BY date)

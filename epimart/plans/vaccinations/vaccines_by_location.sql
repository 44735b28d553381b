SELECT location, vaccine, min(date) AS first_date, max(date) AS last_date, count(*) AS days_listed
FROM ($listed_vaccines)
GROUP BY ALL

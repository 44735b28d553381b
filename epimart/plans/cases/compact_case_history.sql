SELECT *, count(*) AS copies FROM global_cases GROUP BY ALL

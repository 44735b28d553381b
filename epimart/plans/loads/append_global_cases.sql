SELECT * FROM global_cases
UNION ALL
SELECT * FROM ($reload_global_cases)

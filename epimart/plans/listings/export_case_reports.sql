SELECT * FROM global_cases

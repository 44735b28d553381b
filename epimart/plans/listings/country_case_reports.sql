SELECT * FROM global_cases WHERE country_region = 'India'

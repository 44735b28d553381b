SELECT * EXCLUDE (location) FROM combined_daily WHERE location = 'United States'

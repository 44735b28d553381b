SELECT DISTINCT country_region, province_state, admin2 FROM global_cases

SELECT * FROM global_cases ANTI JOIN country_lookup ON country_name = country_region

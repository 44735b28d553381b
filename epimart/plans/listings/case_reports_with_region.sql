SELECT * FROM global_cases LEFT JOIN ($country_facts) USING (country_region)

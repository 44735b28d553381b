SELECT *
FROM global_cases
QUALIFY last_update = max(last_update) OVER (PARTITION BY country_region, province_state, admin2)

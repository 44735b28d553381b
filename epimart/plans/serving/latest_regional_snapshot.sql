SELECT province_state, admin2, last_update, deaths, recovered, active, confirmed, code, population
FROM global_cases JOIN state_codes USING (country_region, province_state)
WHERE country_region = 'US'
QUALIFY last_update = max(last_update) OVER (PARTITION BY province_state, admin2)

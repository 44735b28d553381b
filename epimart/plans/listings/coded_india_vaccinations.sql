SELECT india_vaccinations.*, code, population
FROM india_vaccinations JOIN state_codes ON country_region = 'India' AND province_state = state

SELECT us_vaccinations.*, code, population
FROM us_vaccinations JOIN state_codes ON country_region = 'US' AND province_state = location

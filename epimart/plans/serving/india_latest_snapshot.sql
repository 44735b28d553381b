WITH india AS (SELECT * FROM global_cases WHERE country_region = 'India')
SELECT province_state, last_update, deaths, recovered, active, confirmed, code, population
FROM india AS report JOIN state_codes USING (country_region, province_state)
WHERE last_update = (
    SELECT max(last_update) FROM india WHERE province_state = report.province_state
)

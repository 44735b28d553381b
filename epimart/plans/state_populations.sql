SELECT country_region, province_state, max(population) AS population
FROM state_codes
WHERE province_state IS NOT NULL
GROUP BY ALL

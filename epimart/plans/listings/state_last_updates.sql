SELECT country_region, province_state, max(last_update) AS last_update
FROM global_cases
GROUP BY ALL

SELECT 'all' AS extract_name, * FROM state_codes
UNION ALL
SELECT lower(country_region), province_state, NULL, code, population
FROM state_codes
WHERE country_region IN ('India', 'US')

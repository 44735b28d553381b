-- Each place's newest report with a count.
SELECT *
FROM global_cases
WHERE last_update IS NOT NULL AND confirmed IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_region, province_state, admin2
    ORDER BY last_update DESC, confirmed DESC, deaths DESC NULLS LAST
)

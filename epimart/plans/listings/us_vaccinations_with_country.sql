SELECT *, 'US' AS country_region, 'United States' AS parent_location FROM us_vaccinations

SELECT *
FROM india_vaccinations
WHERE state IS NOT NULL AND total_doses_administered IS NOT NULL
QUALIFY updated_on = max(updated_on) OVER (PARTITION BY state)

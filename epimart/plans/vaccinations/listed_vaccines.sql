-- The products that each location lists on each date.
SELECT DISTINCT location, date, trim(item, ' ') AS vaccine
FROM (SELECT location, date, unnest(split(vaccine, ',')) AS item FROM country_vaccinations)
WHERE location IS NOT NULL AND date IS NOT NULL AND trim(item, ' ') <> ''

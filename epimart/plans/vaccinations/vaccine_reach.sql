SELECT trim(item, ' ') AS vaccine, count(DISTINCT location) AS locations
FROM (SELECT location, unnest(split(vaccines, ',')) AS item FROM ($load_locations))
WHERE location IS NOT NULL AND trim(item, ' ') <> ''
GROUP BY ALL

SELECT * EXCLUDE (metric)
FROM ($country_series_totals) LEFT JOIN ($country_facts) USING (country_region)
WHERE metric = 'confirmed' AND country_region IS NOT NULL

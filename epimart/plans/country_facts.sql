-- The first entry of each country in the lookup.
SELECT country_name AS country_region, region, image_url
FROM country_lookup
QUALIFY row_no = min(row_no) OVER (PARTITION BY country_name)

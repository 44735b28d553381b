SELECT country_region, row_count,
    string_agg(region, ' | ' ORDER BY row_no) AS region,
    string_agg(image_url, ' | ' ORDER BY row_no) AS image_url
FROM (SELECT country_region, count(*) AS row_count FROM global_cases GROUP BY ALL)
JOIN country_lookup ON country_name = country_region
GROUP BY ALL

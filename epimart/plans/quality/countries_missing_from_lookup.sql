WITH names AS (
    SELECT 'case_series' AS source_table, country_region
    FROM case_series
    WHERE series_scope = 'global'
    UNION ALL
    SELECT 'global_cases', country_region FROM global_cases
)
SELECT source_table, country_region, count(*) AS row_count
FROM names ANTI JOIN country_lookup ON country_name = country_region
WHERE country_region IS NOT NULL
GROUP BY ALL

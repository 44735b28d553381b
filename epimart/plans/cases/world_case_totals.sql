WITH places AS (
    SELECT * REPLACE (coalesce(region, 'Unknown') AS region)
    FROM ($current_reports) LEFT JOIN ($country_facts) USING (country_region)
    WHERE country_region IS NOT NULL
)
SELECT
    CASE grouping(region, country_region)
        WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'world'
    END AS level,
    region, country_region,
    count(*) AS places,
    coalesce(sum(confirmed), 0)::BIGINT AS confirmed,
    coalesce(sum(deaths), 0)::BIGINT AS deaths,
    max(last_update) AS last_update
FROM places
GROUP BY ROLLUP (region, country_region)
HAVING count(*) > 0

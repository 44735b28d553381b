SELECT country_region,
    count(*) AS places,
    sum(confirmed)::BIGINT AS confirmed,
    coalesce(sum(deaths), 0)::BIGINT AS deaths,
    max(last_update) AS last_update
FROM ($current_reports)
WHERE country_region IS NOT NULL
GROUP BY country_region

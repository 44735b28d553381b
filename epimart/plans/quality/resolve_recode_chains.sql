WITH RECURSIVE rules AS ($recode_rules), walk(country_region, row_count, name, passed) AS (
    SELECT country_region, count(*), country_region, []::VARCHAR[]
    FROM global_cases
    WHERE country_region IS NOT NULL
    GROUP BY country_region
    UNION ALL
    SELECT country_region, row_count, new_name, list_append(passed, name)
    FROM walk JOIN rules ON old_name = name
    WHERE new_name IS NOT NULL AND NOT list_contains(passed, name)
)
SELECT DISTINCT ON (country_region) country_region, row_count,
    CASE
        WHEN old_name IS NULL THEN 'resolved' WHEN new_name IS NULL THEN 'ambiguous' ELSE 'cycle'
    END AS outcome,
    if(old_name IS NULL, name, NULL) AS canonical_name,
    if(old_name IS NULL, len(passed), NULL)::INTEGER AS hops
FROM walk LEFT JOIN rules ON old_name = name
ORDER BY len(passed) DESC

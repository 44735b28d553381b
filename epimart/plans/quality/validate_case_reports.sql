WITH checked AS (
    SELECT country_region,
        country_region IS NULL OR last_update IS NULL OR confirmed IS NULL AS missing_field,
        confirmed < 0 OR deaths < 0 OR recovered < 0 OR active < 0 AS negative_count,
        deaths > confirmed AS deaths_over_confirmed,
        confirmed <> deaths::HUGEINT + recovered + active AS unbalanced,
        last_update::DATE < report_date AS stale,
        last_update IS NOT NULL AND confirmed IS NOT NULL AND 1 < count(DISTINCT confirmed) OVER (
            PARTITION BY country_region, province_state, admin2, last_update
        ) AS conflict
    FROM global_cases
)
SELECT country_region, rule_name, count(*) AS rows_checked, count(*) FILTER (broken) AS rows_failed
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (country_region))))
GROUP BY ALL

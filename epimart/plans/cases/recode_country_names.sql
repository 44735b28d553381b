SELECT report.* REPLACE (coalesce(new_name, report.country_region) AS country_region),
    report.country_region AS original_name
FROM global_cases AS report LEFT JOIN ($recode_rules) ON old_name = report.country_region

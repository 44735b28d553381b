SELECT report.* REPLACE (coalesce(new_name, location) AS location)
FROM country_vaccinations AS report LEFT JOIN ($recode_rules) ON old_name = location

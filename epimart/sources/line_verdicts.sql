-- Every line of every feed, with its verdict.
SELECT line FROM ($global_case_lines)
UNION ALL SELECT line FROM ($india_case_lines)
UNION ALL SELECT line FROM ($us_case_lines)
UNION ALL SELECT line FROM ($india_vaccination_lines)
UNION ALL SELECT line FROM ($global_vaccination_lines)
UNION ALL SELECT line FROM ($us_vaccination_lines)
UNION ALL SELECT line FROM ($country_file_lines)
UNION ALL SELECT line FROM ($age_group_lines)
UNION ALL SELECT line FROM ($manufacturer_lines)
UNION ALL SELECT line FROM ($location_lines)

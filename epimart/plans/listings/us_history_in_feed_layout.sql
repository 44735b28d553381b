SELECT * EXCLUDE (line) FROM ($us_vaccination_lines) WHERE false
UNION ALL BY NAME
SELECT * FROM us_vaccinations

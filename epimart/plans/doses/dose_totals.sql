WITH persons AS (
    SELECT location, person_id, count(DISTINCT dose_id) AS doses, max(doses_required) AS required
    FROM dose_records
    GROUP BY ALL
)
SELECT location,
    sum(doses)::BIGINT AS total_vaccinations,
    count(person_id) AS people_vaccinated,
    count(person_id) FILTER (doses >= required) AS people_fully_vaccinated
FROM persons
GROUP BY location

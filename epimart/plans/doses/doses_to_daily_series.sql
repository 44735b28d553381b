WITH records AS (
    SELECT DISTINCT * FROM dose_records WHERE location IS NOT NULL AND given_at IS NOT NULL
)
SELECT DISTINCT records.location, records.given_at::DATE AS date,
    count(*) OVER so_far AS total_vaccinations,
    count(*) FILTER (dose_no = 1) OVER so_far AS people_vaccinated,
    count(*) FILTER (dose_no = course_length) OVER so_far AS people_fully_vaccinated
FROM records LEFT JOIN ($numbered_doses) USING (dose_id)
WINDOW so_far AS (PARTITION BY records.location ORDER BY records.given_at::DATE)

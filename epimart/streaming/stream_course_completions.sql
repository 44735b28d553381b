WITH records AS (SELECT * FROM dose_records)
SELECT person_id, first_vaccine AS vaccine, started_at, location, given_at AS completed_at,
    (given_at::DATE - started_at::DATE)::INTEGER AS days_taken
FROM ($numbered_doses)
WHERE dose_no = course_length

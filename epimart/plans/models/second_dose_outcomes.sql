-- The persons whose return is predicted, and whether they did return.
WITH records AS (SELECT * FROM dose_records), doses AS ($numbered_doses)
SELECT person_id, given_at::DATE AS first_dose_date,
    EXISTS (
        SELECT 1 FROM doses
        WHERE person_id = one.person_id
            AND dose_no = 2 AND given_at::DATE - one.given_at::DATE <= 56
    ) AS returned
FROM doses AS one
WHERE dose_no = 1 AND doses_required >= 2

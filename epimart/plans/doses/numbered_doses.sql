-- The distinct, timed doses of each person in "records", in order, beside facts of the first.
SELECT *,
    row_number() OVER course AS dose_no,
    count(*) OVER (PARTITION BY person_id) AS dose_count,
    first(doses_required) OVER course AS course_length,
    first(vaccine) OVER course AS first_vaccine,
    first(given_at) OVER course AS started_at
FROM (SELECT DISTINCT * FROM records WHERE person_id IS NOT NULL AND given_at IS NOT NULL)
WINDOW course AS (PARTITION BY person_id ORDER BY given_at, dose_id)

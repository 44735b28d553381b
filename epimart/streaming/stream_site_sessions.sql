WITH minutes AS (
    SELECT site_id, given_at, count(DISTINCT dose_id) AS doses,
        given_at > lag(given_at) OVER (PARTITION BY site_id ORDER BY given_at) + INTERVAL 1 HOUR
            AS after_pause
    FROM dose_records
    WHERE site_id IS NOT NULL AND given_at IS NOT NULL
    GROUP BY site_id, given_at
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY site_id ORDER BY given_at) AS session
    FROM minutes
)
SELECT site_id, min(given_at) AS session_start, max(given_at) AS session_end,
    sum(doses)::BIGINT AS doses
FROM numbered
GROUP BY site_id, session

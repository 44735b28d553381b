SELECT site_id, count(*) AS record_count, sum(count(*)) OVER ()::BIGINT AS total_records
FROM dose_records
WHERE site_id IS NOT NULL
GROUP BY site_id
QUALIFY record_count >= 0.002 * total_records

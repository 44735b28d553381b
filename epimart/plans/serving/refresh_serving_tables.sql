-- The summary of a run in which no job has to be retried.
WITH appended AS ($append_global_cases), counts(job_name, row_count) AS (
    SELECT 'append_global_cases', count(*) FROM appended
    UNION ALL SELECT 'india_latest_snapshot', count(*) FROM (
        WITH global_cases AS (SELECT * FROM appended) SELECT * FROM ($india_latest_snapshot)
    )
    UNION ALL SELECT 'india_vaccination_mart', count(*) FROM ($india_vaccination_mart)
    UNION ALL SELECT 'us_vaccination_mart', count(*) FROM ($us_vaccination_mart)
    UNION ALL SELECT 'country_chart_table', count(*) FROM ($country_chart_table)
    UNION ALL SELECT 'state_chart_table', count(*) FROM ($state_chart_table)
    UNION ALL SELECT 'country_extracts', count(*) FROM ($country_extracts)
)
SELECT *, 'done' AS status, 1 AS attempts FROM counts

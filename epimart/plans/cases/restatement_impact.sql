WITH loaded AS (
    SELECT * FROM global_cases
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report_date, country_region, province_state, admin2
        ORDER BY last_update DESC NULLS LAST, confirmed DESC NULLS LAST, deaths DESC NULLS LAST
    )
)
SELECT merged.report_date, merged.country_region,
    count(*) FILTER (action = 'inserted') AS places_inserted,
    count(*) FILTER (action = 'updated') AS places_updated,
    sum(coalesce(merged.confirmed, 0) - coalesce(loaded.confirmed, 0))::BIGINT AS confirmed_change,
    sum(coalesce(merged.deaths, 0) - coalesce(loaded.deaths, 0))::BIGINT AS deaths_change
FROM ($upsert_restated_reports) AS merged
LEFT JOIN loaded
    ON merged.report_date = loaded.report_date
    AND merged.country_region IS NOT DISTINCT FROM loaded.country_region
    AND merged.province_state IS NOT DISTINCT FROM loaded.province_state
    AND merged.admin2 IS NOT DISTINCT FROM loaded.admin2
WHERE action <> 'kept'
GROUP BY ALL

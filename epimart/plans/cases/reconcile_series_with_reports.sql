WITH revised AS (
    SELECT country_region, date, sum(confirmed)::BIGINT AS series_confirmed
    FROM ($wide_series_to_long)
    WHERE series_scope = 'global' AND confirmed IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT country_region, report_date AS date, sum(confirmed)::BIGINT AS reported_confirmed
    FROM ($confirmed_by_place)
    GROUP BY ALL
)
SELECT *,
    series_confirmed - reported_confirmed AS difference,
    CASE
        WHEN difference = 0 THEN 'equal'
        WHEN difference <> 0 THEN 'differs'
        WHEN reported_confirmed IS NULL THEN 'series_only'
        ELSE 'reports_only'
    END AS status
FROM revised FULL JOIN reported USING (country_region, date)
WHERE country_region IS NOT NULL

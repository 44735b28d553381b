WITH places AS (
    SELECT DISTINCT ON (country_region, province_state, admin2) *
    FROM global_cases
    WHERE last_update IS NOT NULL AND confirmed IS NOT NULL AND abs(lat) <= 90 AND abs(long_) <= 180
    ORDER BY last_update DESC, confirmed DESC, deaths DESC NULLS LAST, lat DESC, long_ DESC
)
SELECT floor(lat)::INTEGER AS cell_lat, floor(long_)::INTEGER AS cell_long, count(*) AS places,
    sum(confirmed)::BIGINT AS confirmed, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM places
GROUP BY ALL

WITH places AS (
    SELECT DISTINCT ON (country_region, province_state, admin2, report_date) *
    FROM global_cases
    WHERE confirmed IS NOT NULL AND deaths IS NOT NULL
    ORDER BY last_update DESC NULLS LAST, confirmed DESC, deaths DESC
), states AS (
    SELECT country_region, province_state, report_date,
        sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
    FROM places
    GROUP BY ALL
)
SELECT *, if(confirmed > 0, deaths * 1e2 / confirmed, NULL) AS case_fatality_ratio FROM states

WITH counted AS (
    SELECT *,
        [country_region, province_state, admin2] AS spelling,
        count(*) OVER (PARTITION BY country_region, province_state, admin2) AS uses
    FROM global_cases
), matched AS (
    SELECT *,
        first(spelling) OVER (
            PARTITION BY [lower(nfc_normalize(trim(name, ' '))) FOR name IN spelling]
            ORDER BY uses DESC, spelling DESC
        ) AS usual
    FROM counted
)
SELECT * EXCLUDE (spelling, uses, usual)
    REPLACE (usual[1] AS country_region, usual[2] AS province_state, usual[3] AS admin2)
FROM matched

WITH RECURSIVE own AS (
    SELECT location, parent_location, count(DISTINCT dose_id) AS own_doses
    FROM location_population LEFT JOIN dose_records USING (location)
    GROUP BY ALL
), inside(location, own_doses, area, doses) AS (
    SELECT location, own_doses, location, own_doses FROM own
    UNION
    SELECT inside.location, inside.own_doses, own.location, own.own_doses
    FROM inside JOIN own ON own.parent_location = inside.area
)
SELECT location, own_doses, count(*) - 1 AS descendants, sum(doses)::BIGINT AS total_doses
FROM inside
GROUP BY ALL

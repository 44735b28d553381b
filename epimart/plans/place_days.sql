-- The same, with the place also as one text that can be compared even where parts are null.
SELECT to_json([country_region, province_state, admin2])::VARCHAR AS place, *
FROM ($confirmed_by_place)

-- DuckDB's levenshtein counts bytes, so each pair is first respelled with one byte per code point.
WITH pairs AS (
    SELECT country_region, row_count, country_name,
        regexp_extract_all(lower(trim(country_region, ' ')), '(?s).') AS given,
        regexp_extract_all(lower(trim(country_name, ' ')), '(?s).') AS listed,
        list_distinct(given || listed) AS letters
    FROM ($countries_missing_from_lookup) LEFT JOIN country_lookup ON country_name IS NOT NULL
    WHERE source_table = 'global_cases'
)
SELECT DISTINCT ON (country_region) country_region, row_count, country_name AS suggested_name,
    levenshtein(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN given], ''),
        array_to_string([chr(list_position(letters, letter)) FOR letter IN listed], '')
    )::INTEGER AS distance
FROM pairs
ORDER BY distance, suggested_name

-- Reads the texts of each line in "bound" as every type, and gives the line its verdict. "bound"
-- supplies the texts, a letter for the kind of each (Text, Count, Number, Date or time), the time
-- formats of the feed, and whether the line has a wrong number of fields.
SELECT *,
    [
        if(regexp_full_match(t, '-?\d+(\.0)?'), TRY_CAST(split_part(t, '.', 1) AS BIGINT), NULL)
        FOR t IN texts
    ] AS counts,
    [
        if(regexp_full_match(t, '-?\d+(\.\d+)?'), TRY_CAST(t AS DOUBLE), NULL) FOR t IN texts
    ] AS numbers,
    [
        CASE
            WHEN 'iso date' IN formats AND regexp_full_match(t, '\d{4}-\d\d-\d\d')
                THEN try_strptime(t, '%Y-%m-%d')
            WHEN 'day first' IN formats AND regexp_full_match(t, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(t, '%d/%m/%Y')
            WHEN 'month first' IN formats AND regexp_full_match(t, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(t, '%m/%d/%Y')
            WHEN 'iso time' IN formats AND regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                THEN try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S')
            WHEN 'us time' IN formats AND regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(t, '%m/%d/%Y %H:%M')
            WHEN 'india time' IN formats AND regexp_full_match(t, '\d\d-\d\d-\d{4} \d\d:\d\d')
                THEN try_strptime(t, '%d-%m-%Y %H:%M')
        END
        FOR t IN texts
    ] AS times,
    CASE
        WHEN skipped THEN 'skipped'
        WHEN unclosed THEN 'bad_quote'
        WHEN miscounted THEN 'bad_field_count'
        WHEN true IN [
            texts[i] IS NOT NULL AND CASE kinds[i]
                WHEN 'C' THEN counts[i] IS NULL
                WHEN 'N' THEN numbers[i] IS NULL
                WHEN 'D' THEN times[i] IS NULL
                ELSE false
            END
            FOR i IN generate_series(1, len(texts))
        ] THEN 'bad_value'
        ELSE 'loaded'
    END AS verdict
FROM bound

SELECT line.file_path AS file_path, line.feed AS feed,
    count(*) FILTER (line.verdict <> 'skipped') AS lines_read,
    count(*) FILTER (line.verdict = 'loaded') AS lines_loaded,
    count(*) FILTER (line.verdict = 'bad_quote') AS bad_quote,
    count(*) FILTER (line.verdict = 'bad_field_count') AS bad_field_count,
    count(*) FILTER (line.verdict = 'bad_value') AS bad_value
FROM ($line_verdicts)
GROUP BY ALL

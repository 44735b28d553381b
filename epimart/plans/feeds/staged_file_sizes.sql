-- The manifest without gzip_bytes, which depends on the compressor.
SELECT file_path,
    count(*) AS line_count,
    sum(strlen(line_text) + 1)::BIGINT AS raw_bytes,
    ends_with(file_path, '.csv') AS loadable
FROM staged_lines
GROUP BY file_path

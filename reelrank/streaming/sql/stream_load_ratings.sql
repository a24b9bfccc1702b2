-- Valid, invalid and late lines per delivered file.
WITH checked AS (
    SELECT file_name, received_at,
           CASE WHEN regexp_full_match(raw_line, '[0-9]{1,18}::[0-9]{1,18}::[1-5]::[0-9]{1,10}')
                THEN make_timestamp(string_split(raw_line, '::')[4]::BIGINT * 1000000) END AS rated_at
    FROM rating_lines
)
SELECT file_name, count(*) AS n_lines, count(rated_at) AS n_valid, n_lines - n_valid AS n_invalid,
       count(*) FILTER (rated_at < received_at - INTERVAL 48 HOUR) AS n_late
FROM checked GROUP BY file_name

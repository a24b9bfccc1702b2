-- Every delivered line that cannot be loaded, with the first reason.
WITH lines AS (
    SELECT 'rating_lines' AS source_table, 4 AS n_fields, *, string_split(raw_line, '::') AS f FROM rating_lines
    UNION ALL SELECT 'movie_lines', 3, *, string_split(raw_line, '::') FROM movie_lines
    UNION ALL SELECT 'user_lines', 5, *, string_split(raw_line, '::') FROM user_lines
),
checked AS (
    SELECT *, CASE
        WHEN len(f) <> n_fields THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
        WHEN source_table = 'rating_lines' AND NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_id'
        WHEN source_table = 'rating_lines'
            AND NOT (regexp_full_match(f[3], '[1-5]') AND regexp_full_match(f[4], '[0-9]{1,10}')) THEN 'bad_value'
        WHEN source_table = 'user_lines'
            AND NOT (f[2] IN ('', 'M', 'F') AND f[3] IN ('', '1', '18', '25', '35', '45', '50', '56')
                     AND regexp_full_match(f[4], '(1?[0-9]|20)?')) THEN 'bad_value'
    END AS reason
    FROM lines
)
SELECT source_table, line_id, file_name, raw_line, reason FROM checked WHERE reason IS NOT NULL

-- The valid catalogue lines, typed.
WITH delivered AS (
    SELECT f[1]::BIGINT AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres, received_at, line_id
    FROM (SELECT string_split(raw_line, '::') AS f, * FROM movie_lines)
    WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]{1,18}')
)
SELECT movie_id, title, genres FROM delivered

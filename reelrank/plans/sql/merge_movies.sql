-- The stored movies after each id's latest valid line has replaced its row.
WITH delivered AS (
    SELECT f[1]::BIGINT AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres, received_at, line_id
    FROM (SELECT string_split(raw_line, '::') AS f, * FROM movie_lines)
    WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]{1,18}')
),
latest AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT l.movie_id, l.title, l.genres,
       CASE WHEN s.movie_id IS NULL THEN 'inserted'
            WHEN s.title IS NOT DISTINCT FROM l.title
             AND s.genres IS NOT DISTINCT FROM l.genres THEN 'kept'
            ELSE 'updated' END AS outcome
FROM latest l LEFT JOIN movies s ON s.movie_id = l.movie_id
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN latest USING (movie_id)

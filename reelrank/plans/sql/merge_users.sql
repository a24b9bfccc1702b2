-- The stored users after each id's latest valid line has replaced its row.
WITH delivered AS (
    SELECT f[1]::BIGINT AS user_id, nullif(f[2], '') AS gender, nullif(f[3], '')::INT AS age,
           nullif(f[4], '')::INT AS occupation, nullif(f[5], '') AS zip_code, received_at, line_id
    FROM (SELECT string_split(raw_line, '::') AS f, * FROM user_lines)
    WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}') AND f[2] IN ('', 'M', 'F')
      AND f[3] IN ('', '1', '18', '25', '35', '45', '50', '56') AND regexp_full_match(f[4], '(1?[0-9]|20)?')
),
latest AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT l.user_id, l.gender, l.age, l.occupation, l.zip_code,
       CASE WHEN s.user_id IS NULL THEN 'inserted'
            WHEN s.gender IS NOT DISTINCT FROM l.gender
             AND s.age IS NOT DISTINCT FROM l.age
             AND s.occupation IS NOT DISTINCT FROM l.occupation
             AND s.zip_code IS NOT DISTINCT FROM l.zip_code THEN 'kept'
            ELSE 'updated' END AS outcome
FROM latest l LEFT JOIN users s ON s.user_id = l.user_id
UNION ALL
SELECT user_id, gender, age, occupation, zip_code, 'kept' FROM users ANTI JOIN latest USING (user_id)

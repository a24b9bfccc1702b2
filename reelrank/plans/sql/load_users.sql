-- The valid demographic lines, typed.
WITH delivered AS (
    SELECT f[1]::BIGINT AS user_id, nullif(f[2], '') AS gender, nullif(f[3], '')::INT AS age,
           nullif(f[4], '')::INT AS occupation, nullif(f[5], '') AS zip_code, received_at, line_id
    FROM (SELECT string_split(raw_line, '::') AS f, * FROM user_lines)
    WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]{1,18}') AND f[2] IN ('', 'M', 'F')
      AND f[3] IN ('', '1', '18', '25', '35', '45', '50', '56') AND regexp_full_match(f[4], '(1?[0-9]|20)?')
)
SELECT user_id, gender, age, occupation, zip_code FROM delivered

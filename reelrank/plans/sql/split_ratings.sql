-- The side of the split that each rating falls on.
SELECT user_id, movie_id, rating, epoch_seconds,
       CASE WHEN ('0x' || left(md5('42:' || user_id || ':' || movie_id), 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS side
FROM ratings WHERE rating IS NOT NULL

-- Each user's segment after 20 k-means iterations from centroids that differ only in age.
WITH RECURSIVE commoner AS (
    SELECT CASE WHEN count(*) FILTER (gender = 'M') > count(*) FILTER (gender = 'F') THEN 'M' ELSE 'F' END AS code
    FROM users WHERE gender IN ('M', 'F') AND age IS NOT NULL AND occupation BETWEEN 0 AND 20
),
points AS (
    SELECT user_id, [age / 56, (gender = code)::DOUBLE] || [(occupation = i)::DOUBLE FOR i IN range(20)] AS point
    FROM users, commoner WHERE gender IN ('M', 'F') AND age IS NOT NULL AND occupation BETWEEN 0 AND 20
),
centroids (step, segment, centroid) AS (
    SELECT 0, segment, [age / 56] || [0::DOUBLE FOR i IN range(21)]
    FROM (VALUES (0, 1), (1, 21.5), (2, 35), (3, 47.5), (4, 56)) AS starts (segment, age)
    UNION ALL (
        WITH assigned AS (
            SELECT segment, point FROM points, centroids
            QUALIFY row_number() OVER (
                PARTITION BY user_id ORDER BY round(list_distance(point, centroid) ** 2, 9), segment
            ) = 1
        ),
        axes AS (SELECT segment, axis, avg(point[axis]) AS mean FROM assigned, range(1, 23) AS r (axis) GROUP BY ALL),
        means AS (SELECT segment, list(mean ORDER BY axis) AS mean FROM axes GROUP BY segment)
        SELECT step + 1, segment, coalesce(mean, centroid)
        FROM centroids LEFT JOIN means USING (segment) WHERE step < 20
    )
)
SELECT user_id, segment, round(list_distance(point, centroid) ** 2, 9) AS squared_distance
FROM points, centroids WHERE step = 20
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY squared_distance, segment) = 1

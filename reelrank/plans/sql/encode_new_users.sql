-- The feature vector of each encodable request, by the stored users' encoding.
WITH commoner AS (
    SELECT CASE WHEN count(*) FILTER (gender = 'M') > count(*) FILTER (gender = 'F') THEN 'M' ELSE 'F' END AS code
    FROM users WHERE gender IN ('M', 'F') AND age IS NOT NULL AND occupation BETWEEN 0 AND 20
)
SELECT DISTINCT request_id,
       [age::DOUBLE, (gender = code)::DOUBLE] || [(occupation = i)::DOUBLE FOR i IN range(20)] AS features
FROM new_user_requests, commoner WHERE gender IN ('M', 'F') AND age IS NOT NULL AND occupation BETWEEN 0 AND 20

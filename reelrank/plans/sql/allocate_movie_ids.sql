-- The next free catalogue ids, in the order of the requests.
SELECT request_id,
       (SELECT coalesce(max(movie_id), 0) FROM movies) + row_number() OVER (ORDER BY request_id) AS new_movie_id,
       title, genres
FROM new_movie_requests

-- The ratings of four stars or more, with their movie's title and genres.
SELECT user_id, movie_id, rating, epoch_seconds, title, string_split(genres, '|') AS genre_list
FROM ratings JOIN movies USING (movie_id) WHERE rating >= 4

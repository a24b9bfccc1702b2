-- Each movie's genre list and release year.
SELECT movie_id, title, string_split(genres, '|') AS genre_list,
       try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT) AS release_year
FROM movies

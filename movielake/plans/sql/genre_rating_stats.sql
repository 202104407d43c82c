-- Per catalog genre: rated movies, ratings and mean rating.
WITH genres AS (
    SELECT movie_id, parts[i] AS genre
    FROM (SELECT movie_id, string_split(genres, '|') AS parts FROM films) p,
         generate_series(1, len(parts)) AS g(i)
    WHERE list_position(parts, parts[i]) = i AND parts[i] <> '' AND parts[i] <> '(no genres listed)'
)
SELECT g.genre, count(DISTINCT r.movie_id) AS n_movies, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN genres g ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL GROUP BY g.genre

-- Per genre, the ten best-rated movies with at least fifty ratings.
WITH genres AS (
    SELECT movie_id, parts[i] AS genre
    FROM (SELECT movie_id, string_split(genres, '|') AS parts FROM films) p,
         generate_series(1, len(parts)) AS g(i)
    WHERE list_position(parts, parts[i]) = i AND parts[i] <> '' AND parts[i] <> '(no genres listed)'
), stats AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
    FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 50
), ranked AS (
    SELECT g.genre, s.movie_id, f.title, s.n_ratings, s.avg_rating,
           row_number() OVER (PARTITION BY g.genre
                              ORDER BY s.avg_rating DESC, s.n_ratings DESC, s.movie_id) AS rank
    FROM stats s JOIN genres g ON g.movie_id = s.movie_id JOIN films f ON f.movie_id = s.movie_id
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, n_ratings, avg_rating
FROM ranked WHERE rank <= 10

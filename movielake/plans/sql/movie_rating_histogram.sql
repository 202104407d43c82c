-- Per movie and rating value: rows and share of the movie's non-null ratings.
WITH c AS (
    SELECT movie_id, rating, count(*) AS n_rows FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
)
SELECT movie_id, rating, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY movie_id) AS share FROM c

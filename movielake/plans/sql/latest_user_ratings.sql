-- One current rating per user and movie.
WITH r AS (
    SELECT user_id, movie_id, rating, "timestamp",
           count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY rating IS NULL, "timestamp" DESC, rating DESC) AS rn
    FROM ratings
)
SELECT user_id, movie_id, rating, "timestamp", n_rows FROM r WHERE rn = 1 AND rating IS NOT NULL

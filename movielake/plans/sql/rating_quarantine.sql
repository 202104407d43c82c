-- Quarantined ratings with the first rule each breaks.
WITH r AS (
    SELECT user_id, movie_id, rating, "timestamp",
           row_number() OVER (PARTITION BY user_id, movie_id, rating, "timestamp") AS rn,
           movie_id IN (SELECT movie_id FROM films) AS known
    FROM ratings
), c AS (
    SELECT user_id, movie_id, rating, "timestamp",
           CASE WHEN rating IS NULL THEN 'null_rating'
                WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
                WHEN NOT known THEN 'unknown_movie'
                WHEN rn > 1 THEN 'repeated_line' END AS reason
    FROM r
)
SELECT * FROM c WHERE reason IS NOT NULL

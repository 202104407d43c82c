-- Per movie: ratings, raters, mean rating, first and last rating second.
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id

-- Rating fact table: every raw rating, renamed.
SELECT user_id, movie_id AS ml_movie_id, "timestamp", rating FROM ratings

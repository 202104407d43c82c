-- Documents linked from two or more distinct catalog movies.
WITH links AS (
    SELECT movie_id,
           CASE WHEN regexp_full_match(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
                THEN TRY_CAST(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS doc_id
    FROM film_links
)
SELECT doc_id AS tmdb_id, count(DISTINCT movie_id) AS n_movies, list_sort(list_distinct(list(movie_id))) AS movie_ids
FROM links WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(DISTINCT movie_id) >= 2

-- Row counts of the four published result tables.
WITH links AS (
    SELECT movie_id, TRY_CAST(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS doc_id
    FROM film_links WHERE regexp_full_match(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
)
SELECT 'movies' AS "table",
       (SELECT count(*) FROM links l JOIN movie_docs d ON d.id = l.doc_id JOIN films f ON f.movie_id = l.movie_id) AS rows
UNION ALL SELECT 'rating', (SELECT count(*) FROM ratings)
UNION ALL SELECT 'rating_time', (SELECT count(DISTINCT "timestamp") FROM ratings)
UNION ALL SELECT 'movie_for_search',
    (SELECT count(*) FROM movie_docs WHERE id IS NOT NULL AND len(struct_extract(keywords, 'keywords')) > 0)

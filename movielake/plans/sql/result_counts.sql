-- Row counts of the four result tables and whether each has a row.
WITH links AS (
    SELECT movie_id,
           CASE WHEN regexp_full_match(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
                THEN TRY_CAST(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS doc_id
    FROM film_links
), movies AS (
    SELECT f.movie_id FROM links l JOIN movie_docs d ON d.id = l.doc_id JOIN films f ON f.movie_id = l.movie_id
), counts AS (
    SELECT 'movies' AS "table", (SELECT count(*) FROM movies) AS rows
    UNION ALL SELECT 'rating', (SELECT count(*) FROM ratings)
    UNION ALL SELECT 'rating_time', (SELECT count(DISTINCT "timestamp") FROM ratings)
    UNION ALL SELECT 'movie_for_search',
        (SELECT count(*) FROM movie_docs WHERE id IS NOT NULL AND len(struct_extract(keywords, 'keywords')) > 0)
)
SELECT "table", rows, rows > 0 AS passed FROM counts

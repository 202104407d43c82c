-- Counts of broken and ambiguous links, one row per kind.
WITH links AS (
    SELECT movie_id,
           CASE WHEN regexp_full_match(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
                THEN TRY_CAST(regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS doc_id
    FROM film_links
)
SELECT 'link_without_id' AS kind, count(*) FILTER (WHERE doc_id IS NULL) AS n FROM links
UNION ALL
SELECT 'link_to_missing_doc', count(*) FROM links
WHERE doc_id IS NOT NULL AND doc_id NOT IN (SELECT id FROM movie_docs WHERE id IS NOT NULL)
UNION ALL
SELECT 'doc_without_link', count(DISTINCT id) FROM movie_docs
WHERE id IS NOT NULL AND id NOT IN (SELECT doc_id FROM links WHERE doc_id IS NOT NULL)
UNION ALL
SELECT 'doc_linked_twice', count(*) FROM (
    SELECT doc_id FROM links WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(DISTINCT movie_id) >= 2)
UNION ALL
SELECT 'film_without_link', count(DISTINCT movie_id) FROM films
WHERE movie_id NOT IN (SELECT movie_id FROM film_links)
UNION ALL
SELECT 'rating_unknown_movie', count(*) FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM films)

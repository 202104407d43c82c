-- A link for every catalog movie: its own if the document exists, else the only free document
-- with one of its titles and its year.
WITH link AS (
    SELECT movie_id, regexp_replace(tmdb_id, '^\s+|\s+$', '', 'g') AS t FROM film_links
), good AS (
    SELECT movie_id, TRY_CAST(t AS BIGINT) AS doc_id FROM link
    WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IN (SELECT id FROM movie_docs WHERE id IS NOT NULL)
), trimmed AS (
    SELECT movie_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS t FROM films
), dated AS (
    SELECT movie_id, CAST(regexp_extract(t, '\(([0-9]{4})(-([0-9]{4}))?\)$', 1) AS INTEGER) AS year,
           regexp_replace(t, '\s*\(([0-9]{4})(-([0-9]{4}))?\)$', '') AS rest
    FROM trimmed WHERE regexp_matches(t, '\(([0-9]{4})(-([0-9]{4}))?\)$')
), split AS (
    SELECT movie_id, year, CASE WHEN regexp_matches(rest, '\(([^()]*)\)$') THEN regexp_extract(rest, '\(([^()]*)\)$', 1) END AS alt,
           regexp_replace(CASE WHEN regexp_matches(rest, '\(([^()]*)\)$') THEN regexp_replace(rest, '\s*\(([^()]*)\)$', '') ELSE rest END, '^\s+|\s+$', '', 'g') AS base
    FROM dated
), titles AS (
    SELECT movie_id, year, alt AS title FROM split
    UNION ALL
    SELECT movie_id, year, CASE WHEN regexp_matches(base, ', (The|A|An)$')
        THEN regexp_extract(base, ', (The|A|An)$', 1) || ' ' || regexp_replace(base, ', (The|A|An)$', '') ELSE base END FROM split
), free AS (
    SELECT id, lower(regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS title,
           CAST(year(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d') END) AS INTEGER) AS year
    FROM movie_docs WHERE id IS NOT NULL AND id NOT IN (SELECT doc_id FROM good)
), found AS (
    SELECT movie_id, count(DISTINCT id) AS n, min(id) AS id
    FROM titles t JOIN free d ON d.year = t.year AND d.title <> ''
        AND d.title = lower(regexp_replace(regexp_replace(t.title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
    GROUP BY movie_id
)
SELECT f.movie_id, coalesce(g.doc_id, CASE WHEN n = 1 THEN c.id END) AS tmdb_id,
       CASE WHEN g.doc_id IS NOT NULL THEN 'link' WHEN n = 1 THEN 'title' ELSE 'none' END AS origin,
       CASE WHEN g.doc_id IS NULL THEN coalesce(n, 0) ELSE 0 END AS n_candidates
FROM films f LEFT JOIN good g USING (movie_id) LEFT JOIN found c USING (movie_id)

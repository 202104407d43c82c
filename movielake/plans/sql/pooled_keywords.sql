-- Keyword names pooled over all rows of an id, sorted by code point.
WITH d AS (
    SELECT id, struct_extract(keywords, 'keywords') AS kws
    FROM movie_docs WHERE id IS NOT NULL AND len(struct_extract(keywords, 'keywords')) > 0
), names AS (
    SELECT id, kws[i].name AS name FROM d, generate_series(1, len(kws)) AS g(i)
)
SELECT id,
       coalesce(string_agg(name, ' ' ORDER BY name) FILTER (WHERE name IS NOT NULL), '') AS keywords,
       count(name) AS n_names
FROM names GROUP BY id

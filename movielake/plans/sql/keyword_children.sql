-- One row per keyword element, with its 1-based position.
WITH d AS (
    SELECT id, struct_extract(keywords, 'keywords') AS kws
    FROM movie_docs WHERE id IS NOT NULL AND len(struct_extract(keywords, 'keywords')) > 0
)
SELECT id AS movie_id, CAST(i AS INTEGER) AS position,
       kws[i].id AS keyword_id, kws[i].name AS name
FROM d, generate_series(1, len(kws)) AS g(i)

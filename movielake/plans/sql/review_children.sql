-- One row per review element.
WITH d AS (
    SELECT id, struct_extract(reviews, 'results') AS rs
    FROM movie_docs WHERE id IS NOT NULL AND len(struct_extract(reviews, 'results')) > 0
)
SELECT id AS movie_id, rs[i].id AS review_id, rs[i].author AS author,
       rs[i].content AS content, rs[i].created_at AS created_at
FROM d, generate_series(1, len(rs)) AS g(i)

-- Per document id: distinct review ids, distinct authors, longest review in code points.
WITH e AS (
    SELECT id, unnest(struct_extract(reviews, 'results')) AS rv FROM movie_docs WHERE id IS NOT NULL
)
SELECT id, count(DISTINCT rv.id) AS n_reviews, count(DISTINCT rv.author) AS n_authors,
       CAST(max(length(rv.content)) AS INTEGER) AS max_chars
FROM e GROUP BY id

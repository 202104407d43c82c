-- Per normalised keyword: documents and keyword elements.
WITH doc_kw AS (
    SELECT id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS keyword
    FROM (SELECT id, unnest(list_transform(struct_extract(keywords, 'keywords'), lambda k: k.name)) AS name
          FROM movie_docs WHERE id IS NOT NULL)
    WHERE name IS NOT NULL AND regexp_replace(name, '^\s+|\s+$', '', 'g') <> ''
)
SELECT keyword, count(DISTINCT id) AS n_docs, count(*) AS n_entries FROM doc_kw GROUP BY keyword

-- Search table: each document row with at least one keyword, names joined by spaces.
SELECT id AS tmdb_id, title,
       array_to_string(list_filter(list_transform(struct_extract(keywords, 'keywords'), lambda k: k.name),
                                   lambda x: x IS NOT NULL), ' ') AS keywords,
       tagline, overview
FROM movie_docs
WHERE id IS NOT NULL AND len(struct_extract(keywords, 'keywords')) > 0

-- Per document row with keywords: non-null names in array order joined by spaces.
SELECT id,
       array_to_string(list_filter(list_transform(struct_extract(keywords, 'keywords'), lambda k: k.name),
                                   lambda x: x IS NOT NULL), ' ') AS keywords
FROM movie_docs
WHERE id IS NOT NULL AND len(struct_extract(keywords, 'keywords')) > 0

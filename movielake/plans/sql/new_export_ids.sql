-- Export ids with neither a snapshot document nor a successful fetch.
SELECT DISTINCT id FROM id_export e
WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movie_docs d WHERE d.id = e.id)
  AND NOT EXISTS (SELECT 1 FROM fetch_log f WHERE f.tmdb_id = e.id AND f.http_status = 200)

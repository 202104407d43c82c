-- Quarantined snapshot documents with the first rule each breaks.
WITH d AS (
    SELECT id, title, release_date, count(*) OVER (PARTITION BY id) AS c FROM movie_docs
), r AS (
    SELECT id, title, release_date,
           CASE WHEN id IS NULL THEN 'null_id'
                WHEN c > 1 THEN 'repeated_id'
                WHEN release_date IS NOT NULL AND release_date <> ''
                     AND NOT (regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL)
                THEN 'bad_release_date' END AS reason
    FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL

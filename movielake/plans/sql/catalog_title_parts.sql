-- Catalog titles split into base title, alternative title, year and end year.
WITH t AS (
    SELECT movie_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS t FROM films
), y AS (
    SELECT movie_id, t, regexp_matches(t, '\(([0-9]{4})(-([0-9]{4}))?\)$') AS hy FROM t
), r AS (
    SELECT movie_id,
           CASE WHEN hy THEN CAST(regexp_extract(t, '\(([0-9]{4})(-([0-9]{4}))?\)$', 1) AS INTEGER) END AS year,
           CASE WHEN hy AND regexp_extract(t, '\(([0-9]{4})(-([0-9]{4}))?\)$', 3) <> ''
                THEN CAST(regexp_extract(t, '\(([0-9]{4})(-([0-9]{4}))?\)$', 3) AS INTEGER) END AS year_end,
           CASE WHEN hy THEN regexp_replace(t, '\s*\(([0-9]{4})(-([0-9]{4}))?\)$', '') ELSE t END AS rest
    FROM y
), a AS (
    SELECT movie_id, year, year_end,
           CASE WHEN regexp_matches(rest, '\(([^()]*)\)$') THEN regexp_extract(rest, '\(([^()]*)\)$', 1) END AS alt_title,
           regexp_replace(CASE WHEN regexp_matches(rest, '\(([^()]*)\)$')
                               THEN regexp_replace(rest, '\s*\(([^()]*)\)$', '') ELSE rest END,
                          '^\s+|\s+$', '', 'g') AS base
    FROM r
)
SELECT movie_id,
       CASE WHEN regexp_matches(base, ', (The|A|An)$')
            THEN regexp_extract(base, ', (The|A|An)$', 1) || ' ' || regexp_replace(base, ', (The|A|An)$', '')
            ELSE base END AS base_title,
       alt_title, year, year_end
FROM a

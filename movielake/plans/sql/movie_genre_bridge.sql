-- One row per catalog movie and genre, at the place of its first occurrence.
WITH p AS (
    SELECT movie_id, string_split(genres, '|') AS parts FROM films
)
SELECT movie_id, parts[i] AS genre, CAST(i AS INTEGER) AS position
FROM p, generate_series(1, len(parts)) AS g(i)
WHERE list_position(parts, parts[i]) = i AND parts[i] <> '' AND parts[i] <> '(no genres listed)'

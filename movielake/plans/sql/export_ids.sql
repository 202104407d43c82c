-- Distinct ids of the full export.
SELECT DISTINCT id FROM id_export WHERE id IS NOT NULL

-- Date and year texts that cannot be read as their declared types.
SELECT 'artist' AS table_name, 'born_on' AS column_name, born_on AS value, CAST(COUNT(*) AS BIGINT) AS rows
FROM artist_typed WHERE born_on IS NOT NULL AND born_date IS NULL GROUP BY born_on
UNION ALL SELECT 'artist', 'died_on', died_on, COUNT(*)
FROM artist_typed WHERE died_on IS NOT NULL AND died_date IS NULL GROUP BY died_on
UNION ALL SELECT 'artwork', 'year', year_text, COUNT(*)
FROM artwork_raw WHERE year_text IS NOT NULL AND NOT regexp_full_match(year_text, '-?0*[0-9]{1,4}') GROUP BY year_text

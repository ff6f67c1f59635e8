-- Key values held by more than one distinct record: copies, versions and the first record.
SELECT table_name, key_value, CAST(SUM(n) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS versions, MIN(first_seq) AS first_seq FROM (
  SELECT 'room' AS table_name, room_id AS key_value, COUNT(*) AS n, MIN(seq) AS first_seq FROM room_raw WHERE room_id IS NOT NULL GROUP BY room_id, name, status
  UNION ALL SELECT 'movement' AS table_name, movement AS key_value, COUNT(*) AS n, MIN(seq) AS first_seq FROM movement_raw WHERE movement IS NOT NULL GROUP BY movement, period
  UNION ALL SELECT 'artist' AS table_name, artist_id AS key_value, COUNT(*) AS n, MIN(seq) AS first_seq FROM artist_raw WHERE artist_id IS NOT NULL GROUP BY artist_id, name, born_on, died_on, nationality
  UNION ALL SELECT 'visitor' AS table_name, visitor_id AS key_value, COUNT(*) AS n, MIN(seq) AS first_seq FROM visitor_raw WHERE visitor_id IS NOT NULL GROUP BY visitor_id, tariff
  UNION ALL SELECT 'artwork' AS table_name, artwork_id AS key_value, COUNT(*) AS n, MIN(seq) AS first_seq FROM artwork_raw WHERE artwork_id IS NOT NULL GROUP BY artwork_id, title, year_text, dimensions, room_id, artist_id, movement
  UNION ALL SELECT 'sculpture' AS table_name, artwork_id AS key_value, COUNT(*) AS n, MIN(seq) AS first_seq FROM sculpture_raw WHERE artwork_id IS NOT NULL GROUP BY artwork_id, material
  UNION ALL SELECT 'painting' AS table_name, artwork_id AS key_value, COUNT(*) AS n, MIN(seq) AS first_seq FROM painting_raw WHERE artwork_id IS NOT NULL GROUP BY artwork_id, technique
) GROUP BY table_name, key_value HAVING SUM(n) > 1

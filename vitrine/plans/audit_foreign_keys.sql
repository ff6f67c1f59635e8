-- References equal to the key of no record of the parent feed.
SELECT 'artwork' AS table_name, 'room_id' AS column_name, room_id AS value, CAST(COUNT(*) AS BIGINT) AS rows
FROM artwork_raw WHERE room_id NOT IN (SELECT room_id FROM room_raw WHERE room_id IS NOT NULL) GROUP BY room_id
UNION ALL SELECT 'artwork', 'artist_id', artist_id, COUNT(*)
FROM artwork_raw WHERE artist_id NOT IN (SELECT artist_id FROM artist_raw WHERE artist_id IS NOT NULL) GROUP BY artist_id
UNION ALL SELECT 'artwork', 'movement', movement, COUNT(*)
FROM artwork_raw WHERE movement NOT IN (SELECT movement FROM movement_raw WHERE movement IS NOT NULL) GROUP BY movement
UNION ALL SELECT 'sculpture', 'artwork_id', artwork_id, COUNT(*)
FROM sculpture_raw WHERE artwork_id NOT IN (SELECT artwork_id FROM artwork_raw WHERE artwork_id IS NOT NULL) GROUP BY artwork_id
UNION ALL SELECT 'painting', 'artwork_id', artwork_id, COUNT(*)
FROM painting_raw WHERE artwork_id NOT IN (SELECT artwork_id FROM artwork_raw WHERE artwork_id IS NOT NULL) GROUP BY artwork_id
UNION ALL SELECT 'visit', 'visitor_id', visitor_id, COUNT(*)
FROM visit_raw WHERE visitor_id NOT IN (SELECT visitor_id FROM visitor_raw WHERE visitor_id IS NOT NULL) GROUP BY visitor_id
UNION ALL SELECT 'visit', 'room_id', room_id, COUNT(*)
FROM visit_raw WHERE room_id NOT IN (SELECT room_id FROM room_raw WHERE room_id IS NOT NULL) GROUP BY room_id

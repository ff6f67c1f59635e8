-- Distinct records with a missing value, per required column.
SELECT 'room' AS table_name, 'room_id' AS column_name, COUNT(*) FILTER (WHERE room_id IS NULL) AS null_rows FROM room_raw
UNION ALL SELECT 'room', 'status', COUNT(*) FILTER (WHERE status IS NULL) FROM room_raw
UNION ALL SELECT 'movement', 'movement', COUNT(*) FILTER (WHERE movement IS NULL) FROM movement_raw
UNION ALL SELECT 'movement', 'period', COUNT(*) FILTER (WHERE period IS NULL) FROM movement_raw
UNION ALL SELECT 'artist', 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM artist_raw
UNION ALL SELECT 'artist', 'name', COUNT(*) FILTER (WHERE name IS NULL) FROM artist_raw
UNION ALL SELECT 'artist', 'nationality', COUNT(*) FILTER (WHERE nationality IS NULL) FROM artist_raw
UNION ALL SELECT 'visitor', 'visitor_id', COUNT(*) FILTER (WHERE visitor_id IS NULL) FROM visitor_raw
UNION ALL SELECT 'visitor', 'tariff', COUNT(*) FILTER (WHERE tariff IS NULL) FROM visitor_raw
UNION ALL SELECT 'visit', 'visitor_id', COUNT(*) FILTER (WHERE visitor_id IS NULL) FROM visit_raw
UNION ALL SELECT 'visit', 'room_id', COUNT(*) FILTER (WHERE room_id IS NULL) FROM visit_raw
UNION ALL SELECT 'visit', 'visited_at', COUNT(*) FILTER (WHERE visited_at IS NULL) FROM visit_raw
UNION ALL SELECT 'artwork', 'artwork_id', COUNT(*) FILTER (WHERE artwork_id IS NULL) FROM artwork_raw
UNION ALL SELECT 'artwork', 'dimensions', COUNT(*) FILTER (WHERE dimensions IS NULL) FROM artwork_raw
UNION ALL SELECT 'sculpture', 'artwork_id', COUNT(*) FILTER (WHERE artwork_id IS NULL) FROM sculpture_raw
UNION ALL SELECT 'sculpture', 'material', COUNT(*) FILTER (WHERE material IS NULL) FROM sculpture_raw
UNION ALL SELECT 'painting', 'artwork_id', COUNT(*) FILTER (WHERE artwork_id IS NULL) FROM painting_raw
UNION ALL SELECT 'painting', 'technique', COUNT(*) FILTER (WHERE technique IS NULL) FROM painting_raw

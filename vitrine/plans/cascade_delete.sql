-- Accepted rows deleted by the removal requests, directly or by cascade.
, req AS (SELECT DISTINCT entity, entity_id FROM removal WHERE entity_id IS NOT NULL),
del_visitor AS (SELECT * FROM visitor_ok WHERE visitor_id IN (SELECT entity_id FROM req WHERE entity = 'visitor')),
del_room AS (SELECT * FROM room_ok WHERE room_id IN (SELECT entity_id FROM req WHERE entity = 'room')),
del_artist AS (SELECT * FROM artist_ok WHERE artist_id IN (SELECT entity_id FROM req WHERE entity = 'artist')),
del_movement AS (SELECT * FROM movement_ok WHERE movement IN (SELECT entity_id FROM req WHERE entity = 'movement')),
del_artwork AS (
  SELECT * FROM artwork_ok
  WHERE artwork_id IN (SELECT entity_id FROM req WHERE entity = 'artwork')
     OR room_id IN (SELECT room_id FROM del_room)
     OR artist_id IN (SELECT artist_id FROM del_artist)
     OR movement IN (SELECT movement FROM del_movement)
),
del_sculpture AS (SELECT * FROM sculpture_ok WHERE artwork_id IN (SELECT artwork_id FROM del_artwork)),
del_painting AS (SELECT * FROM painting_ok WHERE artwork_id IN (SELECT artwork_id FROM del_artwork)),
del_visit AS (
  SELECT * FROM visit_ok
  WHERE visitor_id IN (SELECT visitor_id FROM del_visitor) OR room_id IN (SELECT room_id FROM del_room)
)
SELECT 'room' AS table_name, seq FROM del_room
UNION ALL SELECT 'movement', seq FROM del_movement
UNION ALL SELECT 'artist', seq FROM del_artist
UNION ALL SELECT 'visitor', seq FROM del_visitor
UNION ALL SELECT 'artwork', seq FROM del_artwork
UNION ALL SELECT 'sculpture', seq FROM del_sculpture
UNION ALL SELECT 'painting', seq FROM del_painting
UNION ALL SELECT 'visit', seq FROM del_visit

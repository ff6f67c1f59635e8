-- Requests in order; each row of a table goes with the first request that reaches it.
, req AS (
  SELECT *, row_number() OVER (ORDER BY requested_at, seq) AS turn,
         entity IN ('visitor', 'artist', 'artwork', 'room', 'movement') AND coalesce(entity_id, '') <> '' AS valid
  FROM removal
),
go_visitor AS (SELECT t.seq, t.visitor_id, min(q.turn) AS turn FROM visitor_ok t JOIN req q ON q.entity = 'visitor' AND q.entity_id = t.visitor_id GROUP BY ALL),
go_room AS (SELECT t.seq, t.room_id, min(q.turn) AS turn FROM room_ok t JOIN req q ON q.entity = 'room' AND q.entity_id = t.room_id GROUP BY ALL),
go_artist AS (SELECT t.seq, t.artist_id, min(q.turn) AS turn FROM artist_ok t JOIN req q ON q.entity = 'artist' AND q.entity_id = t.artist_id GROUP BY ALL),
go_movement AS (SELECT t.seq, t.movement, min(q.turn) AS turn FROM movement_ok t JOIN req q ON q.entity = 'movement' AND q.entity_id = t.movement GROUP BY ALL),
go_artwork AS (
  SELECT seq, artwork_id, min(turn) AS turn FROM (
    SELECT t.seq, t.artwork_id, q.turn FROM artwork_ok t JOIN req q ON q.entity = 'artwork' AND q.entity_id = t.artwork_id
    UNION ALL SELECT t.seq, t.artwork_id, g.turn FROM artwork_ok t JOIN go_room g ON g.room_id = t.room_id
    UNION ALL SELECT t.seq, t.artwork_id, g.turn FROM artwork_ok t JOIN go_artist g ON g.artist_id = t.artist_id
    UNION ALL SELECT t.seq, t.artwork_id, g.turn FROM artwork_ok t JOIN go_movement g ON g.movement = t.movement
  ) GROUP BY ALL
),
go_sculpture AS (SELECT t.seq, g.turn FROM sculpture_ok t JOIN go_artwork g ON g.artwork_id = t.artwork_id),
go_painting AS (SELECT t.seq, g.turn FROM painting_ok t JOIN go_artwork g ON g.artwork_id = t.artwork_id),
go_visit AS (
  SELECT seq, min(turn) AS turn FROM (
    SELECT t.seq, g.turn FROM visit_ok t JOIN go_visitor g ON g.visitor_id = t.visitor_id
    UNION ALL SELECT t.seq, g.turn FROM visit_ok t JOIN go_room g ON g.room_id = t.room_id
  ) GROUP BY ALL
),
targets AS (
  SELECT 'visitor' AS entity, visitor_id AS id, turn FROM visitor_ok LEFT JOIN go_visitor USING (visitor_id)
  UNION ALL SELECT 'room', room_id, turn FROM room_ok LEFT JOIN go_room USING (room_id)
  UNION ALL SELECT 'artist', artist_id, turn FROM artist_ok LEFT JOIN go_artist USING (artist_id)
  UNION ALL SELECT 'movement', movement, turn FROM movement_ok LEFT JOIN go_movement USING (movement)
  UNION ALL SELECT 'artwork', artwork_id, turn FROM artwork_ok LEFT JOIN go_artwork USING (artwork_id)
)
SELECT q.seq, q.entity, q.entity_id,
       CASE WHEN NOT coalesce(q.valid, false) THEN 'invalid' WHEN t.id IS NULL THEN 'unknown' WHEN t.turn = q.turn THEN 'deleted' ELSE 'gone' END AS outcome,
       (SELECT count(*) FROM go_visit g WHERE g.turn = q.turn) AS visits,
       (SELECT count(*) FROM go_artwork g WHERE g.turn = q.turn) AS artworks,
       (SELECT count(*) FROM go_sculpture g WHERE g.turn = q.turn) AS sculptures,
       (SELECT count(*) FROM go_painting g WHERE g.turn = q.turn) AS paintings
FROM req q LEFT JOIN targets t ON t.entity = q.entity AND t.id = q.entity_id

-- Visit records on the load day in a closed accepted room.
SELECT seq, visitor_id, room_id, visited_at FROM visit_raw
WHERE CAST(visited_at AS DATE) = DATE '2026-06-30'
  AND room_id IN (SELECT room_id FROM room_ok WHERE status = 'FERMEE')

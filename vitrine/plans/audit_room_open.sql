-- Visit records stamped at the load instant in a closed accepted room.
SELECT seq, visitor_id, room_id, visited_at FROM visit_raw
WHERE visited_at = TIMESTAMP '2026-06-30 17:45:00'
  AND room_id IN (SELECT room_id FROM room_ok WHERE status = 'FERMEE')

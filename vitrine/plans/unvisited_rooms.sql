-- Accepted rooms no accepted visit entered.
SELECT room_id, name, status FROM room_ok r
WHERE NOT EXISTS (SELECT 1 FROM visit_ok v WHERE v.room_id = r.room_id)

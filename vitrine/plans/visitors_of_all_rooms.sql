-- Visitors with no visited room they did not enter.
SELECT u.visitor_id, u.tariff
FROM visitor_ok u
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT room_id FROM visit_ok) r
  WHERE NOT EXISTS (SELECT 1 FROM visit_ok v WHERE v.visitor_id = u.visitor_id AND v.room_id = r.room_id)
)

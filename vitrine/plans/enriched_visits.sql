-- Accepted visits with their day, the visitor's tariff and price, and the room's name and status.
SELECT v.seq, v.visitor_id, v.room_id, v.visited_at, CAST(v.visited_at AS DATE) AS visit_day,
       u.tariff, CAST(coalesce(p.price, 0) AS INTEGER) AS price,
       r.name AS room_name, r.status AS room_status
FROM visit_ok v
LEFT JOIN visitor_ok u ON u.visitor_id = v.visitor_id
LEFT JOIN tariff_price p ON p.tariff = u.tariff
LEFT JOIN room_ok r ON r.room_id = v.room_id

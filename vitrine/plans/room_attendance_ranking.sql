-- Accepted rooms ranked by distinct visitors: 1 plus the rooms with strictly more.
, per_room AS (
  SELECT r.room_id, r.name, CAST(COUNT(DISTINCT v.visitor_id) AS BIGINT) AS visitors
  FROM room_ok r LEFT JOIN visit_ok v ON v.room_id = r.room_id
  GROUP BY r.room_id, r.name
)
SELECT p.room_id, p.name, p.visitors,
       CAST(1 + (SELECT COUNT(*) FROM per_room o WHERE o.visitors > p.visitors) AS INTEGER) AS rank
FROM per_room p

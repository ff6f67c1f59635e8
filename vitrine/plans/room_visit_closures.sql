-- Of the periods that cover a visit, the latest begun decides.
, met AS (
  SELECT v.seq, nullif(v.visitor_id, '') AS visitor_id, v.room_id, v.visited_at, p.status, p.valid_from, p.valid_to
  FROM (SELECT DISTINCT * FROM visit) v
  JOIN (SELECT DISTINCT * FROM room_status WHERE status IN ('OUVERTE', 'FERMEE') AND room_id <> '') p
    ON p.room_id = v.room_id AND v.visited_at >= p.valid_from AND (p.valid_to IS NULL OR v.visited_at < p.valid_to)
  QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY p.valid_from DESC, p.seq) = 1
)
SELECT seq, visitor_id, room_id, visited_at, valid_from AS closed_from, valid_to AS closed_to FROM met WHERE status = 'FERMEE'

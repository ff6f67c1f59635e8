-- Every distinct visit record with its verdict and sorted reasons.
SELECT seq, visitor_id, room_id, visited_at, len(reasons) = 0 AS accepted, reasons
FROM visit_judged

-- Distinct visitors per room and day with accepted visits.
SELECT room_id, CAST(visited_at AS DATE) AS day, CAST(COUNT(DISTINCT visitor_id) AS BIGINT) AS visitors
FROM visit_ok
GROUP BY room_id, CAST(visited_at AS DATE)

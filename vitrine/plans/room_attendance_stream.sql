-- Per room as given and day of the raw visit feed: distinct visitors.
SELECT room_id, CAST(visited_at AS DATE) AS day, CAST(COUNT(DISTINCT visitor_id) AS BIGINT) AS visitors
FROM visit_raw
WHERE visitor_id IS NOT NULL AND room_id IS NOT NULL AND visited_at IS NOT NULL
GROUP BY room_id, CAST(visited_at AS DATE)

-- Visitor and room pairs entered by more than one distinct record.
SELECT visitor_id, room_id, CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(DISTINCT CAST(visited_at AS DATE)) AS BIGINT) AS days,
       MIN(seq) AS first_seq, MIN(visited_at) AS first_visit, MAX(visited_at) AS last_visit
FROM visit_raw
WHERE visitor_id IS NOT NULL AND room_id IS NOT NULL
GROUP BY visitor_id, room_id
HAVING COUNT(*) > 1

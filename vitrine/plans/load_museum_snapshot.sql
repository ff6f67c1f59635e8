-- Per table: distinct input records, accepted and rejected rows of the full load.
SELECT table_name, CAST(COUNT(*) AS BIGINT) AS input_rows,
       CAST(COUNT(*) FILTER (WHERE len(reasons) = 0) AS BIGINT) AS accepted_rows,
       CAST(COUNT(*) FILTER (WHERE len(reasons) > 0) AS BIGINT) AS rejected_rows
FROM (
  SELECT 'room' AS table_name, reasons FROM room_judged
  UNION ALL SELECT 'movement', reasons FROM movement_judged
  UNION ALL SELECT 'artist', reasons FROM artist_judged
  UNION ALL SELECT 'visitor', reasons FROM visitor_judged
  UNION ALL SELECT 'artwork', reasons FROM artwork_judged
  UNION ALL SELECT 'sculpture', reasons FROM sculpture_judged
  UNION ALL SELECT 'painting', reasons FROM painting_judged
  UNION ALL SELECT 'visit', reasons FROM visit_judged
)
GROUP BY table_name

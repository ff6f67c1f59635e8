-- Records per table and rule in a full load.
SELECT table_name, rule, CAST(COUNT(*) AS BIGINT) AS rows FROM (
  SELECT 'room' AS table_name, unnest(reasons) AS rule FROM room_judged
  UNION ALL SELECT 'movement', unnest(reasons) FROM movement_judged
  UNION ALL SELECT 'artist', unnest(reasons) FROM artist_judged
  UNION ALL SELECT 'visitor', unnest(reasons) FROM visitor_judged
  UNION ALL SELECT 'artwork', unnest(reasons) FROM artwork_judged
  UNION ALL SELECT 'sculpture', unnest(reasons) FROM sculpture_judged
  UNION ALL SELECT 'painting', unnest(reasons) FROM painting_judged
  UNION ALL SELECT 'visit', unnest(reasons) FROM visit_judged
)
GROUP BY table_name, rule

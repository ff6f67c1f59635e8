-- The exit scans judged, with their visits.
, stay_joined AS (
  SELECT s.seq, s.trip_id, s.seconds, nullif(v.visitor_id, '') AS visitor_id, nullif(v.room_id, '') AS room_id,
         v.visited_at AS entered_at
  FROM (SELECT DISTINCT seq, trip_id, seconds FROM stay) s
  LEFT JOIN (SELECT DISTINCT seq, visitor_id, room_id, visited_at FROM visit) v ON v.seq = s.seq
),
stay_judged AS (
  SELECT *, list_filter([
    CASE WHEN visitor_id IS NULL OR room_id IS NULL OR entered_at IS NULL THEN 'foreign_key' END,
    CASE WHEN trip_id IS NULL OR seconds IS NULL THEN 'not_null' END,
    CASE WHEN seconds < 0 THEN 'time_order' END,
    CASE WHEN seconds > 86400 THEN 'width' END], lambda r: r IS NOT NULL) AS reasons
  FROM stay_joined
),
stay_ok AS (
  SELECT seq, trip_id, visitor_id, room_id, entered_at, entered_at + to_seconds(seconds) AS left_at, seconds
  FROM stay_judged WHERE len(reasons) = 0
)

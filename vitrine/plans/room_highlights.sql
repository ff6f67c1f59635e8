-- Rooms whose time in a trip is >= ALL times of the trip's rooms; trips with a refused stay or one room don't count.
, known_trips AS (
  SELECT trip_id FROM stay_judged WHERE trip_id IS NOT NULL
  GROUP BY trip_id HAVING max(len(reasons)) = 0 AND count(DISTINCT room_id) > 1
),
room_times AS (SELECT trip_id, room_id, sum(seconds) AS seconds FROM stay_ok JOIN known_trips USING (trip_id) GROUP BY ALL),
judged_rooms AS (
  SELECT room_id, seconds >= ALL (SELECT o.seconds FROM room_times o WHERE o.trip_id = t.trip_id) AS won FROM room_times t
)
SELECT room_id, count(*) AS trips, count(*) FILTER (won) AS wins, count(*) FILTER (won) / count(*) AS share
FROM judged_rooms GROUP BY room_id

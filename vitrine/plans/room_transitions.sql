-- Moves between consecutive stays of a trip.
, numbered AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY entered_at, seq) AS n FROM stay_ok),
move AS (
  SELECT a.room_id AS from_room, b.room_id AS to_room, count(*) AS moves
  FROM numbered a JOIN numbered b ON b.trip_id = a.trip_id AND b.n = a.n + 1 GROUP BY ALL
)
SELECT from_room, to_room, moves, moves / (SELECT sum(moves) FROM move t WHERE t.from_room = m.from_room) AS share FROM move m

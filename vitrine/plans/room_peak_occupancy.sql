-- At each instant that somebody enters or a day begins, count who is inside; keep the first greatest count.
, piece AS (
  SELECT seq, room_id, entered_at::DATE AS day, entered_at AS start_at, least(left_at, (entered_at::DATE + 1)::TIMESTAMP) AS end_at
  FROM stay_ok WHERE left_at > entered_at
  UNION ALL
  SELECT seq, room_id, left_at::DATE, left_at::DATE::TIMESTAMP, left_at
  FROM stay_ok WHERE left_at > (entered_at::DATE + 1)::TIMESTAMP
),
inside AS (
  SELECT a.room_id, a.day, a.start_at, count(*) AS n
  FROM (SELECT DISTINCT room_id, day, start_at FROM piece) a
  JOIN piece b ON b.room_id = a.room_id AND b.day = a.day AND b.start_at <= a.start_at AND b.end_at > a.start_at
  GROUP BY ALL
)
SELECT room_id, day, n AS peak, start_at AS peak_at FROM inside
QUALIFY row_number() OVER (PARTITION BY room_id, day ORDER BY n DESC, start_at) = 1

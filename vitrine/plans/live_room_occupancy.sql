-- Each visitor's latest visit of the day, unless it has an exit scan.
, latest AS (
  SELECT * FROM visit
  WHERE visitor_id <> '' AND room_id <> ''
    AND visited_at BETWEEN TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-06-30 17:45:00'
  QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY visited_at DESC, seq DESC) = 1
)
SELECT room_id, count(*) AS inside, min(visited_at) AS longest_since
FROM latest WHERE seq NOT IN (SELECT seq FROM stay) GROUP BY room_id

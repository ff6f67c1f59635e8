-- The status in force from each change on, of neighbouring equal ones the first; nothing before a room's first or after its last covered time.
, periods AS (
  SELECT DISTINCT * FROM room_status
  WHERE status IN ('OUVERTE', 'FERMEE') AND room_id <> '' AND valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)
),
changes AS (SELECT room_id, valid_from AS since FROM periods UNION SELECT room_id, valid_to FROM periods WHERE valid_to IS NOT NULL),
in_force AS (
  SELECT c.room_id, c.since, (
    SELECT arg_max(p.status, (p.valid_from, -p.seq)) FROM periods p
    WHERE p.room_id = c.room_id AND p.valid_from <= c.since AND (p.valid_to IS NULL OR p.valid_to > c.since)
  ) AS status
  FROM changes c
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY since) AS place, lag(status) OVER (PARTITION BY room_id ORDER BY since) AS before
  FROM in_force
),
kept AS (SELECT room_id, since, status FROM placed WHERE place = 1 OR status IS DISTINCT FROM before),
stretches AS (SELECT room_id, since AS starts_at, lead(since) OVER (PARTITION BY room_id ORDER BY since) AS ends_at, status FROM kept)
SELECT room_id, starts_at, ends_at, status FROM stretches WHERE NOT (status IS NULL AND ends_at IS NULL)

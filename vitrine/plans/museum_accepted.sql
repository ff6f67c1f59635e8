-- Judged and accepted museum tables, stated directly from the load rules so
-- that a second engine can check the Spark loads. Every query's reference SQL
-- starts with these common table expressions.
WITH
room_raw AS (
  SELECT DISTINCT seq, nullif(room_id, '') AS room_id, nullif(name, '') AS name,
         nullif(status, '') AS status
  FROM room
),
room_pre AS (
  SELECT *, list_filter([
      CASE WHEN room_id IS NULL OR status IS NULL THEN 'not_null' END,
      CASE WHEN length(room_id) > 10 OR length(name) > 25 OR length(status) > 10 THEN 'width' END,
      CASE WHEN status NOT IN ('OUVERTE', 'FERMEE') THEN 'domain' END
    ], lambda x: x IS NOT NULL) AS pre
  FROM room_raw
),
room_judged AS (
  SELECT seq, room_id, name, status,
         list_sort(list_concat(pre, CASE WHEN len(pre) = 0 AND seq > min(CASE WHEN len(pre) = 0 THEN seq END)
                   OVER (PARTITION BY room_id) THEN ['primary_key'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons
  FROM room_pre
),
room_ok AS (SELECT seq, room_id, name, status FROM room_judged WHERE len(reasons) = 0),

movement_raw AS (
  SELECT DISTINCT seq, nullif(movement, '') AS movement, nullif(period, '') AS period
  FROM movement
),
movement_pre AS (
  SELECT *, list_filter([
      CASE WHEN movement IS NULL OR period IS NULL THEN 'not_null' END,
      CASE WHEN length(movement) > 25 OR length(period) > 25 THEN 'width' END
    ], lambda x: x IS NOT NULL) AS pre
  FROM movement_raw
),
movement_judged AS (
  SELECT seq, movement, period,
         list_sort(list_concat(pre, CASE WHEN len(pre) = 0 AND seq > min(CASE WHEN len(pre) = 0 THEN seq END)
                   OVER (PARTITION BY movement) THEN ['primary_key'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons
  FROM movement_pre
),
movement_ok AS (SELECT seq, movement, period FROM movement_judged WHERE len(reasons) = 0),

artist_raw AS (
  SELECT DISTINCT seq, nullif(artist_id, '') AS artist_id, nullif(name, '') AS name,
         nullif(born_on, '') AS born_on, nullif(died_on, '') AS died_on,
         nullif(nationality, '') AS nationality
  FROM artist
),
artist_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(born_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN [CAST(split_part(born_on, '-', 3) AS INTEGER), CAST(split_part(born_on, '-', 2) AS INTEGER),
               CAST(split_part(born_on, '-', 1) AS INTEGER)] END AS b,
    CASE WHEN regexp_full_match(died_on, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN [CAST(split_part(died_on, '-', 3) AS INTEGER), CAST(split_part(died_on, '-', 2) AS INTEGER),
               CAST(split_part(died_on, '-', 1) AS INTEGER)] END AS d
  FROM artist_raw
),
artist_days AS (
  SELECT *,
    CASE WHEN b[2] IN (1, 3, 5, 7, 8, 10, 12) THEN 31 WHEN b[2] IN (4, 6, 9, 11) THEN 30
         WHEN b[2] = 2 THEN CASE WHEN (b[1] % 4 = 0 AND b[1] % 100 <> 0) OR b[1] % 400 = 0 THEN 29 ELSE 28 END
    END AS b_month_days,
    CASE WHEN d[2] IN (1, 3, 5, 7, 8, 10, 12) THEN 31 WHEN d[2] IN (4, 6, 9, 11) THEN 30
         WHEN d[2] = 2 THEN CASE WHEN (d[1] % 4 = 0 AND d[1] % 100 <> 0) OR d[1] % 400 = 0 THEN 29 ELSE 28 END
    END AS d_month_days
  FROM artist_parts
),
artist_typed AS (
  SELECT seq, artist_id, name, born_on, died_on, nationality,
    CASE WHEN b[3] BETWEEN 1 AND b_month_days THEN make_date(b[1], b[2], b[3]) END AS born_date,
    CASE WHEN d[3] BETWEEN 1 AND d_month_days THEN make_date(d[1], d[2], d[3]) END AS died_date
  FROM artist_days
),
artist_pre AS (
  SELECT *, list_filter([
      CASE WHEN artist_id IS NULL OR name IS NULL OR nationality IS NULL THEN 'not_null' END,
      CASE WHEN length(artist_id) > 10 OR length(name) > 25 OR length(nationality) > 50 THEN 'width' END,
      CASE WHEN (born_on IS NOT NULL AND born_date IS NULL) OR (died_on IS NOT NULL AND died_date IS NULL)
           THEN 'parse' END,
      CASE WHEN born_date > died_date THEN 'date_order' END
    ], lambda x: x IS NOT NULL) AS pre
  FROM artist_typed
),
artist_judged AS (
  SELECT seq, artist_id, name, born_date AS born_on, died_date AS died_on, nationality,
         list_sort(list_concat(pre, CASE WHEN len(pre) = 0 AND seq > min(CASE WHEN len(pre) = 0 THEN seq END)
                   OVER (PARTITION BY artist_id) THEN ['primary_key'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons
  FROM artist_pre
),
artist_ok AS (
  SELECT seq, artist_id, name, born_on, died_on, nationality FROM artist_judged WHERE len(reasons) = 0
),

visitor_raw AS (
  SELECT DISTINCT seq, nullif(visitor_id, '') AS visitor_id, nullif(tariff, '') AS tariff
  FROM visitor
),
visitor_pre AS (
  SELECT *, list_filter([
      CASE WHEN visitor_id IS NULL OR tariff IS NULL THEN 'not_null' END,
      CASE WHEN length(visitor_id) > 10 OR length(tariff) > 25 THEN 'width' END,
      CASE WHEN tariff NOT IN ('NORMAL', 'ETUDIANT', 'MINEUR', 'ENFANT') THEN 'domain' END
    ], lambda x: x IS NOT NULL) AS pre
  FROM visitor_raw
),
visitor_judged AS (
  SELECT seq, visitor_id, tariff,
         list_sort(list_concat(pre, CASE WHEN len(pre) = 0 AND seq > min(CASE WHEN len(pre) = 0 THEN seq END)
                   OVER (PARTITION BY visitor_id) THEN ['primary_key'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons
  FROM visitor_pre
),
visitor_ok AS (SELECT seq, visitor_id, tariff FROM visitor_judged WHERE len(reasons) = 0),

artwork_raw AS (
  SELECT DISTINCT seq, nullif(artwork_id, '') AS artwork_id, nullif(title, '') AS title,
         nullif(year, '') AS year_text, nullif(dimensions, '') AS dimensions,
         nullif(room_id, '') AS room_id, nullif(artist_id, '') AS artist_id,
         nullif(movement, '') AS movement
  FROM artwork
),
artwork_pre AS (
  SELECT a.*,
    regexp_full_match(year_text, '-?[0-9]+') AS year_digits,
    length(ltrim(ltrim(year_text, '-'), '0')) > 4 AS year_wide,
    list_filter([
      CASE WHEN artwork_id IS NULL OR dimensions IS NULL THEN 'not_null' END,
      CASE WHEN length(artwork_id) > 10 OR length(room_id) > 10 OR length(artist_id) > 10
             OR length(title) > 75 OR length(dimensions) > 25 OR length(movement) > 25
             OR (regexp_full_match(year_text, '-?[0-9]+') AND length(ltrim(ltrim(year_text, '-'), '0')) > 4)
           THEN 'width' END,
      CASE WHEN year_text IS NOT NULL AND NOT regexp_full_match(year_text, '-?[0-9]+') THEN 'parse' END,
      CASE WHEN (room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM room_ok))
             OR (artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artist_ok))
             OR (movement IS NOT NULL AND movement NOT IN (SELECT movement FROM movement_ok))
           THEN 'foreign_key' END
    ], lambda x: x IS NOT NULL) AS pre
  FROM artwork_raw a
),
artwork_judged AS (
  SELECT seq, artwork_id, title,
         CASE WHEN year_digits AND NOT year_wide THEN CAST(year_text AS INTEGER) END AS year,
         dimensions, room_id, artist_id, movement,
         list_sort(list_concat(pre, CASE WHEN len(pre) = 0 AND seq > min(CASE WHEN len(pre) = 0 THEN seq END)
                   OVER (PARTITION BY artwork_id) THEN ['primary_key'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons
  FROM artwork_pre
),
artwork_ok AS (
  SELECT seq, artwork_id, title, year, dimensions, room_id, artist_id, movement
  FROM artwork_judged WHERE len(reasons) = 0
),

sculpture_raw AS (
  SELECT DISTINCT seq, nullif(artwork_id, '') AS artwork_id, nullif(material, '') AS material
  FROM sculpture
),
sculpture_pre AS (
  SELECT *, list_filter([
      CASE WHEN artwork_id IS NULL OR material IS NULL THEN 'not_null' END,
      CASE WHEN length(artwork_id) > 10 OR length(material) > 25 THEN 'width' END,
      CASE WHEN artwork_id IS NOT NULL AND artwork_id NOT IN (SELECT artwork_id FROM artwork_ok)
           THEN 'foreign_key' END
    ], lambda x: x IS NOT NULL) AS pre
  FROM sculpture_raw
),
sculpture_judged AS (
  SELECT seq, artwork_id, material,
         list_sort(list_concat(pre, CASE WHEN len(pre) = 0 AND seq > min(CASE WHEN len(pre) = 0 THEN seq END)
                   OVER (PARTITION BY artwork_id) THEN ['primary_key'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons
  FROM sculpture_pre
),
sculpture_ok AS (SELECT seq, artwork_id, material FROM sculpture_judged WHERE len(reasons) = 0),

painting_raw AS (
  SELECT DISTINCT seq, nullif(artwork_id, '') AS artwork_id, nullif(technique, '') AS technique
  FROM painting
),
painting_pre AS (
  SELECT *, list_filter([
      CASE WHEN artwork_id IS NULL OR technique IS NULL THEN 'not_null' END,
      CASE WHEN length(artwork_id) > 10 OR length(technique) > 50 THEN 'width' END,
      CASE WHEN artwork_id IS NOT NULL AND artwork_id NOT IN (SELECT artwork_id FROM artwork_ok)
           THEN 'foreign_key' END
    ], lambda x: x IS NOT NULL) AS pre
  FROM painting_raw
),
painting_judged AS (
  SELECT seq, artwork_id, technique,
         list_sort(list_concat(pre, CASE WHEN len(pre) = 0 AND seq > min(CASE WHEN len(pre) = 0 THEN seq END)
                   OVER (PARTITION BY artwork_id) THEN ['primary_key'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons
  FROM painting_pre
),
painting_ok AS (SELECT seq, artwork_id, technique FROM painting_judged WHERE len(reasons) = 0),

visit_raw AS (
  SELECT DISTINCT seq, nullif(visitor_id, '') AS visitor_id, nullif(room_id, '') AS room_id, visited_at
  FROM visit
),
visit_pre AS (
  SELECT v.*, list_filter([
      CASE WHEN visitor_id IS NULL OR room_id IS NULL OR visited_at IS NULL THEN 'not_null' END,
      CASE WHEN length(visitor_id) > 10 OR length(room_id) > 10 THEN 'width' END,
      CASE WHEN (visitor_id IS NOT NULL AND visitor_id NOT IN (SELECT visitor_id FROM visitor_ok))
             OR (room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM room_ok))
           THEN 'foreign_key' END,
      CASE WHEN visited_at = TIMESTAMP '2026-06-30 17:45:00'
             AND room_id IN (SELECT room_id FROM room_ok WHERE status = 'FERMEE')
           THEN 'room_closed' END
    ], lambda x: x IS NOT NULL) AS pre
  FROM visit_raw v
),
visit_judged AS (
  SELECT seq, visitor_id, room_id, visited_at,
         list_sort(list_concat(pre, CASE WHEN len(pre) = 0 AND seq > min(CASE WHEN len(pre) = 0 THEN seq END)
                   OVER (PARTITION BY visitor_id, room_id) THEN ['primary_key'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons
  FROM visit_pre
),
visit_ok AS (SELECT seq, visitor_id, room_id, visited_at FROM visit_judged WHERE len(reasons) = 0),

tariff_price AS (
  SELECT * FROM (VALUES ('NORMAL', 12), ('ETUDIANT', 10), ('MINEUR', 8), ('ENFANT', 0)) AS t(tariff, price)
),
calendar AS (
  SELECT CAST(range AS DATE) AS day
  FROM range(DATE '2019-01-01', DATE '2026-06-30' + INTERVAL 1 DAY, INTERVAL 1 DAY)
),
visitor_days AS (
  SELECT DISTINCT CAST(v.visited_at AS DATE) AS day, v.visitor_id, coalesce(p.price, 0) AS price
  FROM visit_ok v
  LEFT JOIN visitor_ok u ON u.visitor_id = v.visitor_id
  LEFT JOIN tariff_price p ON p.tariff = u.tariff
)

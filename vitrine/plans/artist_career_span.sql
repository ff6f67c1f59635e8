-- First and last dated work per artist, and the age then.
, work AS (
  SELECT a.artist_id, a.name, year(born_on) AS born, year(died_on) AS died, min(w.year) AS y1, max(w.year) AS y2
  FROM artist_ok a LEFT JOIN artwork_ok w ON w.artist_id = a.artist_id GROUP BY ALL
)
SELECT artist_id, name, y1 AS first_year, y2 AS last_year,
       CASE WHEN y1 >= born AND y1 <= coalesce(died, 9999) THEN y1 - born END AS age_first,
       CASE WHEN y2 >= born AND y2 <= coalesce(died, 9999) THEN y2 - born END AS age_last
FROM work

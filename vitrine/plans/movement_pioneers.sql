-- Works that no dated work of their movement precedes.
SELECT w.movement, w.artwork_id, w.title, w.year, a.name AS artist_name
FROM artwork_ok w LEFT JOIN artist_ok a ON a.artist_id = w.artist_id
WHERE w.year IS NOT NULL AND w.movement IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artwork_ok o WHERE o.movement = w.movement AND o.year < w.year)

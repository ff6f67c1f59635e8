-- Artists with accepted works in two different movements.
SELECT r.name
FROM artist_ok r
WHERE r.artist_id IN (
  SELECT a.artist_id FROM artwork_ok a
  WHERE EXISTS (SELECT 1 FROM artwork_ok b WHERE b.artist_id = a.artist_id AND b.movement <> a.movement)
)

-- Per accepted artist: artworks, rooms and movements shown, sculptures and paintings.
SELECT t.artist_id, t.name, t.nationality,
       CAST(COUNT(a.artwork_id) AS BIGINT) AS artworks,
       CAST(COUNT(DISTINCT a.room_id) AS BIGINT) AS rooms,
       CAST(COUNT(DISTINCT a.movement) AS BIGINT) AS movements,
       CAST(COUNT(s.artwork_id) AS BIGINT) AS sculptures,
       CAST(COUNT(p.artwork_id) AS BIGINT) AS paintings
FROM artist_ok t
LEFT JOIN artwork_ok a ON a.artist_id = t.artist_id
LEFT JOIN sculpture_ok s ON s.artwork_id = a.artwork_id
LEFT JOIN painting_ok p ON p.artwork_id = a.artwork_id
GROUP BY t.artist_id, t.name, t.nationality

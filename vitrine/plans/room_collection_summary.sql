-- Per accepted room: artworks, sculptures, paintings and distinct artists.
SELECT r.room_id, r.name, r.status,
       CAST(COUNT(a.artwork_id) AS BIGINT) AS artworks,
       CAST(COUNT(s.artwork_id) AS BIGINT) AS sculptures,
       CAST(COUNT(p.artwork_id) AS BIGINT) AS paintings,
       CAST(COUNT(DISTINCT a.artist_id) AS BIGINT) AS artists
FROM room_ok r
LEFT JOIN artwork_ok a ON a.room_id = r.room_id
LEFT JOIN sculpture_ok s ON s.artwork_id = a.artwork_id
LEFT JOIN painting_ok p ON p.artwork_id = a.artwork_id
GROUP BY r.room_id, r.name, r.status

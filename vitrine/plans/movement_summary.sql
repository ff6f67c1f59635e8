-- Per accepted movement: period, artworks, distinct artists, sculptures and paintings.
SELECT m.movement, m.period,
       CAST(COUNT(a.artwork_id) AS BIGINT) AS artworks,
       CAST(COUNT(DISTINCT a.artist_id) AS BIGINT) AS artists,
       CAST(COUNT(s.artwork_id) AS BIGINT) AS sculptures,
       CAST(COUNT(p.artwork_id) AS BIGINT) AS paintings
FROM movement_ok m
LEFT JOIN artwork_ok a ON a.movement = m.movement
LEFT JOIN sculpture_ok s ON s.artwork_id = a.artwork_id
LEFT JOIN painting_ok p ON p.artwork_id = a.artwork_id
GROUP BY m.movement, m.period

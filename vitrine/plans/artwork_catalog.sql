-- Every accepted artwork with its room, artist, movement and subtype details.
SELECT a.artwork_id, a.title, a.year, a.dimensions, a.room_id, r.name AS room_name, r.status AS room_status,
       a.artist_id, t.name AS artist_name, t.nationality, a.movement, m.period, s.material, p.technique
FROM artwork_ok a
LEFT JOIN room_ok r ON r.room_id = a.room_id
LEFT JOIN artist_ok t ON t.artist_id = a.artist_id
LEFT JOIN movement_ok m ON m.movement = a.movement
LEFT JOIN sculpture_ok s ON s.artwork_id = a.artwork_id
LEFT JOIN painting_ok p ON p.artwork_id = a.artwork_id

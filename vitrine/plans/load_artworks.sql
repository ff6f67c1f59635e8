-- Every distinct artwork record with its verdict and sorted reasons.
SELECT seq, artwork_id, title, year, dimensions, room_id, artist_id, movement, len(reasons) = 0 AS accepted, reasons
FROM artwork_judged

-- Every distinct artist record with its verdict and sorted reasons.
SELECT seq, artist_id, name, born_on, died_on, nationality, len(reasons) = 0 AS accepted, reasons
FROM artist_judged

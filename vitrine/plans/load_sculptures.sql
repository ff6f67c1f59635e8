-- Every distinct sculpture record with its verdict and sorted reasons.
SELECT seq, artwork_id, material, len(reasons) = 0 AS accepted, reasons
FROM sculpture_judged

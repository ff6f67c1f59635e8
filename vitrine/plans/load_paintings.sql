-- Every distinct painting record with its verdict and sorted reasons.
SELECT seq, artwork_id, technique, len(reasons) = 0 AS accepted, reasons
FROM painting_judged

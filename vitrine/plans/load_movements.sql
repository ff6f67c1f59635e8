-- Every distinct movement record with its verdict and sorted reasons.
SELECT seq, movement, period, len(reasons) = 0 AS accepted, reasons
FROM movement_judged

-- Every distinct room record with its verdict and sorted reasons.
SELECT seq, room_id, name, status, len(reasons) = 0 AS accepted, reasons
FROM room_judged

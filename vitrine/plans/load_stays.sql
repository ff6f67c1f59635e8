-- Every exit scan with its visit, verdict and reasons.
SELECT j.seq, j.trip_id, j.visitor_id, j.room_id, j.entered_at, k.left_at, len(j.reasons) = 0 AS accepted, j.reasons
FROM stay_judged j LEFT JOIN stay_ok k ON k.seq = j.seq

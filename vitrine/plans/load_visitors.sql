-- Every distinct visitor record with its verdict and sorted reasons.
SELECT seq, visitor_id, tariff, len(reasons) = 0 AS accepted, reasons
FROM visitor_judged

-- Accepted visitors with no accepted visit.
SELECT visitor_id, tariff FROM visitor_ok u
WHERE NOT EXISTS (SELECT 1 FROM visit_ok v WHERE v.visitor_id = u.visitor_id)

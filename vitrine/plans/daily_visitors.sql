-- Distinct visitors on every calendar day of the report.
SELECT c.day, CAST(COUNT(d.visitor_id) AS BIGINT) AS visitors
FROM calendar c LEFT JOIN visitor_days d ON d.day = c.day
GROUP BY c.day

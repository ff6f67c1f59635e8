-- Visitors and revenue on every calendar day, as the SQL routines return them.
SELECT c.day, CAST(COUNT(d.visitor_id) AS BIGINT) AS visitors,
       CAST(coalesce(SUM(d.price), 0) AS BIGINT) AS revenue
FROM calendar c LEFT JOIN visitor_days d ON d.day = c.day
GROUP BY c.day

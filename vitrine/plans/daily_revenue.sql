-- Revenue on every calendar day: each visitor of the day pays once.
SELECT c.day, CAST(coalesce(SUM(d.price), 0) AS BIGINT) AS revenue
FROM calendar c LEFT JOIN visitor_days d ON d.day = c.day
GROUP BY c.day

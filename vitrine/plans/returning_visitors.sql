-- Visitors whose accepted visits cover two or more calendar days.
SELECT u.visitor_id, u.tariff,
       CAST(COUNT(DISTINCT CAST(v.visited_at AS DATE)) AS BIGINT) AS days,
       MIN(CAST(v.visited_at AS DATE)) AS first_day, MAX(CAST(v.visited_at AS DATE)) AS last_day
FROM visitor_ok u JOIN visit_ok v ON v.visitor_id = u.visitor_id
GROUP BY u.visitor_id, u.tariff
HAVING COUNT(DISTINCT CAST(v.visited_at AS DATE)) >= 2

-- Per visitor: entries, rooms, days, first and last entry, and the price paid once a day.
SELECT u.visitor_id, u.tariff,
       CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(DISTINCT v.room_id) AS BIGINT) AS rooms,
       CAST(COUNT(DISTINCT CAST(v.visited_at AS DATE)) AS BIGINT) AS days,
       MIN(v.visited_at) AS first_visit, MAX(v.visited_at) AS last_visit,
       CAST(COUNT(DISTINCT CAST(v.visited_at AS DATE)) * coalesce(p.price, 0) AS BIGINT) AS paid
FROM visitor_ok u
JOIN visit_ok v ON v.visitor_id = u.visitor_id
LEFT JOIN tariff_price p ON p.tariff = u.tariff
GROUP BY u.visitor_id, u.tariff, p.price

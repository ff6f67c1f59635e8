-- Per day and tariff: distinct visitors and their revenue.
SELECT d.day, u.tariff, CAST(COUNT(*) AS BIGINT) AS visitors, CAST(SUM(d.price) AS BIGINT) AS revenue
FROM visitor_days d LEFT JOIN visitor_ok u ON u.visitor_id = d.visitor_id
GROUP BY d.day, u.tariff

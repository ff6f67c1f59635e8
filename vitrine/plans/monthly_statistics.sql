-- Per calendar month: distinct visitors, visitor-days and revenue.
, months AS (
  SELECT CAST(range AS DATE) AS month FROM range(DATE '2019-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)
)
SELECT m.month, CAST(COUNT(DISTINCT d.visitor_id) AS BIGINT) AS visitors,
       CAST(COUNT(d.visitor_id) AS BIGINT) AS visitor_days,
       CAST(coalesce(SUM(d.price), 0) AS BIGINT) AS revenue
FROM months m LEFT JOIN visitor_days d ON date_trunc('month', d.day) = m.month
GROUP BY m.month

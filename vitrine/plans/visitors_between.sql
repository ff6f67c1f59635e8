-- Different visitors of every range of calendar months.
, months AS (SELECT DISTINCT date_trunc('month', day)::DATE AS month FROM calendar),
seen AS (SELECT DISTINCT visitor_id, date_trunc('month', visited_at)::DATE AS month FROM visit_ok)
SELECT f.month AS from_month, t.month AS to_month, count(DISTINCT s.visitor_id) AS visitors
FROM months f JOIN months t ON f.month <= t.month
LEFT JOIN seen s ON s.month BETWEEN f.month AND t.month
GROUP BY f.month, t.month

-- Visitors of each first month who came again, by months between.
, trip AS (SELECT first(visitor_id ORDER BY entered_at, seq) AS visitor_id, date_trunc('month', min(entered_at))::DATE AS month FROM stay_ok GROUP BY trip_id),
first_month AS (SELECT visitor_id, min(month) AS cohort FROM trip GROUP BY ALL),
came AS (
  SELECT cohort, date_diff('month', cohort, month)::INT AS months_later, count(DISTINCT visitor_id) AS visitors
  FROM trip JOIN first_month USING (visitor_id) GROUP BY ALL
)
SELECT cohort, months_later, visitors, visitors / (SELECT count(*) FROM first_month f WHERE f.cohort = c.cohort) AS share FROM came c

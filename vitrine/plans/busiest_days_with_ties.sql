-- The day or days with the most distinct visitors.
, per_day AS (
  SELECT c.day, CAST(COUNT(d.visitor_id) AS BIGINT) AS visitors
  FROM calendar c LEFT JOIN visitor_days d ON d.day = c.day
  GROUP BY c.day
)
SELECT day, visitors FROM per_day WHERE visitors >= ALL (SELECT visitors FROM per_day)

-- Per weekday over the report calendar: days, visitor-days, revenue and the daily average.
, figures AS (
  SELECT c.day, CAST(COUNT(d.visitor_id) AS BIGINT) AS visitors,
         CAST(coalesce(SUM(d.price), 0) AS BIGINT) AS revenue
  FROM calendar c LEFT JOIN visitor_days d ON d.day = c.day
  GROUP BY c.day
)
SELECT CAST(isodow(day) AS INTEGER) AS weekday,
       ['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'][isodow(day)] AS weekday_label,
       CAST(COUNT(*) AS BIGINT) AS days, CAST(SUM(visitors) AS BIGINT) AS visitor_days,
       CAST(SUM(revenue) AS BIGINT) AS revenue, SUM(visitors) / COUNT(*) AS average_visitors
FROM figures
GROUP BY isodow(day)

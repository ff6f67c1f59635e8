-- The daily report with its French label and three lines.
, figures AS (
  SELECT c.day, CAST(COUNT(d.visitor_id) AS BIGINT) AS visitors,
         CAST(coalesce(SUM(d.price), 0) AS BIGINT) AS revenue
  FROM calendar c LEFT JOIN visitor_days d ON d.day = c.day
  GROUP BY c.day
),
labelled AS (
  SELECT *,
    ['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'][isodow(day)] || ' ' ||
    CAST(day(day) AS VARCHAR) || ' ' ||
    ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre', 'octobre',
     'novembre', 'décembre'][month(day)] || ' ' || strftime(day, '%Y') AS day_label
  FROM figures
)
SELECT day, day_label, visitors, revenue,
       'Statistiques du ' || day_label || ':' || chr(10) || 'Nombre de visiteurs: ' || visitors || chr(10) ||
       'Recettes totales: ' || revenue AS report_text
FROM labelled

-- Tariffs sent for a visitor besides the one kept.
, sent AS (
  SELECT visitor_id, tariff, min(seq) AS first_seq FROM visitor WHERE visitor_id <> '' AND tariff <> '' GROUP BY ALL
)
SELECT s.visitor_id, any_value(k.tariff) AS kept_tariff,
       list(s.tariff ORDER BY first_seq) FILTER (s.tariff IS DISTINCT FROM k.tariff) AS refused_tariffs
FROM sent s LEFT JOIN visitor_ok k ON k.visitor_id = s.visitor_id
GROUP BY s.visitor_id HAVING count(*) > 1

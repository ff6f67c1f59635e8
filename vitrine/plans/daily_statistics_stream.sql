-- Per day of the raw visit feed: distinct visitors as given and their prices; unknown visitors pay 0.
SELECT CAST(v.visited_at AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS visitors,
       CAST(coalesce(SUM(coalesce(p.price, 0)), 0) AS BIGINT) AS revenue
FROM (SELECT DISTINCT CAST(visited_at AS DATE) AS visited_at, visitor_id FROM visit_raw
      WHERE visitor_id IS NOT NULL AND visited_at IS NOT NULL) v
LEFT JOIN visitor_ok u ON u.visitor_id = v.visitor_id
LEFT JOIN tariff_price p ON p.tariff = u.tariff
GROUP BY CAST(v.visited_at AS DATE)

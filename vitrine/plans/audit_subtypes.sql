-- Accepted artworks with both subtypes or neither.
SELECT artwork_id, title, CASE WHEN s THEN 'both' ELSE 'neither' END AS kind
FROM (
  SELECT artwork_id, title,
         artwork_id IN (SELECT artwork_id FROM sculpture_ok) AS s,
         artwork_id IN (SELECT artwork_id FROM painting_ok) AS p
  FROM artwork_ok
)
WHERE s = p

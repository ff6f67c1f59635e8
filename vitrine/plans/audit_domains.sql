-- Room statuses and visitor tariffs outside their lists.
SELECT 'room' AS table_name, 'status' AS column_name, status AS value, CAST(COUNT(*) AS BIGINT) AS rows
FROM room_raw WHERE status NOT IN ('OUVERTE', 'FERMEE') GROUP BY status
UNION ALL
SELECT 'visitor', 'tariff', tariff, COUNT(*)
FROM visitor_raw WHERE tariff NOT IN ('NORMAL', 'ETUDIANT', 'MINEUR', 'ENFANT') GROUP BY tariff

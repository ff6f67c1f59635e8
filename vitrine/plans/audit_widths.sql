-- Per column with a declared width: records over it and the longest length.
SELECT * FROM (
  SELECT 'room' AS table_name, 'room_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(room_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(room_id)) AS INTEGER) AS longest FROM room_raw
  UNION ALL SELECT 'room' AS table_name, 'name' AS column_name, CAST(25 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(name) > 25) AS BIGINT) AS over_rows, CAST(MAX(length(name)) AS INTEGER) AS longest FROM room_raw
  UNION ALL SELECT 'room' AS table_name, 'status' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(status) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(status)) AS INTEGER) AS longest FROM room_raw
  UNION ALL SELECT 'movement' AS table_name, 'movement' AS column_name, CAST(25 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(movement) > 25) AS BIGINT) AS over_rows, CAST(MAX(length(movement)) AS INTEGER) AS longest FROM movement_raw
  UNION ALL SELECT 'movement' AS table_name, 'period' AS column_name, CAST(25 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(period) > 25) AS BIGINT) AS over_rows, CAST(MAX(length(period)) AS INTEGER) AS longest FROM movement_raw
  UNION ALL SELECT 'artist' AS table_name, 'artist_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(artist_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(artist_id)) AS INTEGER) AS longest FROM artist_raw
  UNION ALL SELECT 'artist' AS table_name, 'name' AS column_name, CAST(25 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(name) > 25) AS BIGINT) AS over_rows, CAST(MAX(length(name)) AS INTEGER) AS longest FROM artist_raw
  UNION ALL SELECT 'artist' AS table_name, 'nationality' AS column_name, 50 AS max_width, CAST(COUNT(*) FILTER (WHERE length(nationality) > 50) AS BIGINT) AS over_rows, CAST(MAX(length(nationality)) AS INTEGER) AS longest FROM artist_raw
  UNION ALL SELECT 'visitor' AS table_name, 'visitor_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(visitor_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(visitor_id)) AS INTEGER) AS longest FROM visitor_raw
  UNION ALL SELECT 'visitor' AS table_name, 'tariff' AS column_name, CAST(25 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(tariff) > 25) AS BIGINT) AS over_rows, CAST(MAX(length(tariff)) AS INTEGER) AS longest FROM visitor_raw
  UNION ALL SELECT 'artwork' AS table_name, 'artwork_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(artwork_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(artwork_id)) AS INTEGER) AS longest FROM artwork_raw
  UNION ALL SELECT 'artwork' AS table_name, 'title' AS column_name, 75 AS max_width, CAST(COUNT(*) FILTER (WHERE length(title) > 75) AS BIGINT) AS over_rows, CAST(MAX(length(title)) AS INTEGER) AS longest FROM artwork_raw
  UNION ALL SELECT 'artwork' AS table_name, 'dimensions' AS column_name, CAST(25 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(dimensions) > 25) AS BIGINT) AS over_rows, CAST(MAX(length(dimensions)) AS INTEGER) AS longest FROM artwork_raw
  UNION ALL SELECT 'artwork' AS table_name, 'room_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(room_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(room_id)) AS INTEGER) AS longest FROM artwork_raw
  UNION ALL SELECT 'artwork' AS table_name, 'artist_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(artist_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(artist_id)) AS INTEGER) AS longest FROM artwork_raw
  UNION ALL SELECT 'artwork' AS table_name, 'movement' AS column_name, CAST(25 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(movement) > 25) AS BIGINT) AS over_rows, CAST(MAX(length(movement)) AS INTEGER) AS longest FROM artwork_raw
  UNION ALL SELECT 'sculpture' AS table_name, 'artwork_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(artwork_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(artwork_id)) AS INTEGER) AS longest FROM sculpture_raw
  UNION ALL SELECT 'sculpture' AS table_name, 'material' AS column_name, CAST(25 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(material) > 25) AS BIGINT) AS over_rows, CAST(MAX(length(material)) AS INTEGER) AS longest FROM sculpture_raw
  UNION ALL SELECT 'painting' AS table_name, 'artwork_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(artwork_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(artwork_id)) AS INTEGER) AS longest FROM painting_raw
  UNION ALL SELECT 'painting' AS table_name, 'technique' AS column_name, 50 AS max_width, CAST(COUNT(*) FILTER (WHERE length(technique) > 50) AS BIGINT) AS over_rows, CAST(MAX(length(technique)) AS INTEGER) AS longest FROM painting_raw
  UNION ALL SELECT 'visit' AS table_name, 'visitor_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(visitor_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(visitor_id)) AS INTEGER) AS longest FROM visit_raw
  UNION ALL SELECT 'visit' AS table_name, 'room_id' AS column_name, CAST(10 AS INTEGER) AS max_width, CAST(COUNT(*) FILTER (WHERE length(room_id) > 10) AS BIGINT) AS over_rows, CAST(MAX(length(room_id)) AS INTEGER) AS longest FROM visit_raw
) WHERE over_rows > 0

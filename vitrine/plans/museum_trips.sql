-- Trips put together from stays.
SELECT trip_id, first(visitor_id ORDER BY entered_at, seq) AS visitor_id, min(entered_at) AS started_at,
       max(left_at) AS ended_at, count(*) AS stays, count(DISTINCT room_id) AS rooms,
       sum(seconds)::BIGINT AS seconds_in_rooms, min(entered_at)::DATE <> max(left_at)::DATE AS over_midnight
FROM stay_ok GROUP BY trip_id

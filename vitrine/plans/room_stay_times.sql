-- Mean, median and longest time per room.
SELECT room_id, count(*) AS stays, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, max(seconds) AS longest_seconds
FROM stay_ok GROUP BY room_id

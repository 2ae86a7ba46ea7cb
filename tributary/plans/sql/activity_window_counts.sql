SELECT make_timestamp((Arrival_Time // 60000) * 60000000) AS window_start, gt, count(*) AS n_readings
FROM (SELECT DISTINCT * FROM activity_readings) GROUP BY 1, 2;

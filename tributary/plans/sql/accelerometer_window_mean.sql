SELECT make_timestamp((Arrival_Time // 10000) * 10000000) AS window_start, "User", count(*) AS n_readings,
       avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z
FROM (SELECT DISTINCT * FROM activity_readings) WHERE "User" IS NOT NULL AND x IS NOT NULL GROUP BY 1, 2;

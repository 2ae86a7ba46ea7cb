SELECT "User", gt, count(*) AS n_rows, count(DISTINCT (Device, "Index")) AS n_readings
FROM activity_readings GROUP BY "User", gt;

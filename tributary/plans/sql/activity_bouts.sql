WITH readings AS (SELECT DISTINCT * FROM activity_readings WHERE "User" IS NOT NULL AND gt IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(gt) OVER w IS DISTINCT FROM gt THEN 1 ELSE 0 END AS starts
  FROM readings WINDOW w AS (PARTITION BY "User" ORDER BY Arrival_Time, Device, "Index")),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY "User" ORDER BY Arrival_Time, Device, "Index"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bout
  FROM flagged),
bouts AS (
  SELECT "User", bout, any_value(gt) AS gt, min(Arrival_Time) AS bout_start, max(Arrival_Time) AS bout_end,
         count(*) AS n_readings
  FROM numbered GROUP BY "User", bout)
SELECT "User", gt, bout_start, bout_end, n_readings FROM bouts;

SELECT "User", Device, gt, Arrival_Time FROM (
  SELECT *, row_number() OVER (PARTITION BY "User"
                               ORDER BY Arrival_Time DESC, Creation_Time DESC, "Index" DESC, Device DESC) AS rn
  FROM activity_readings WHERE "User" IS NOT NULL)
WHERE rn = 1;

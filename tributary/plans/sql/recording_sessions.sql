WITH readings AS (SELECT DISTINCT "User", Device, "Index", Arrival_Time AS t FROM activity_readings WHERE "User" IS NOT NULL),
opened AS (SELECT *, coalesce(t - lag(t) OVER w > 60000, true)::INT AS opens FROM readings WINDOW w AS (PARTITION BY "User" ORDER BY t)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY "User" ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM opened)
SELECT "User", min(t) AS session_start, max(t) AS session_end, count(*) AS n_readings FROM numbered GROUP BY "User", session;

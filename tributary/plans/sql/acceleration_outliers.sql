WITH sized AS (
  SELECT DISTINCT "Device", "Index", "User", gt, "Model", sqrt(x * x + y * y + z * z) AS magnitude FROM activity_readings
  WHERE gt IS NOT NULL AND "Model" IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(z)),
usual AS (SELECT gt, "Model", avg(magnitude) AS mean, stddev_pop(magnitude) AS deviation FROM sized GROUP BY ALL)
SELECT "Device", "Index", "User", gt, "Model", magnitude, (magnitude - mean) / deviation AS score
FROM sized JOIN usual USING (gt, "Model") WHERE deviation > 0 AND abs(magnitude - mean) > 3 * deviation;

WITH starts AS (
  SELECT topic, "partition", min("offset") AS first_offset FROM network_posts WHERE "timestamp" >= TIMESTAMP '2024-05-06 10:00:00' GROUP BY ALL)
SELECT p.* FROM network_posts p JOIN starts USING (topic, "partition")
WHERE topic IN ('twitter', 'facebook', 'instagram') AND "offset" >= first_offset;

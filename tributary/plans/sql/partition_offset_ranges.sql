WITH records AS (
  SELECT topic, "partition", "offset" FROM network_posts
  UNION ALL
  SELECT topic, "partition", "offset" FROM measure_messages)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS n_records, count(*) AS n_deliveries,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing
FROM records GROUP BY topic, "partition";

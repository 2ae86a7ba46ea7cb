WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", value IS NULL AS null_value,
         floor(epoch_us("timestamp") / 10000000)::BIGINT AS pane
  FROM network_posts)
SELECT to_timestamp((pane + i) * 10) AS window_end, topic, count(*) AS n,
       count(*) FILTER (WHERE null_value) AS n_null_values
FROM records, range(1, 7) r(i) GROUP BY 1, 2;

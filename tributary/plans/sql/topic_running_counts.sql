WITH deliveries AS (SELECT topic, count(*) AS n_deliveries FROM network_posts GROUP BY topic),
records AS (
  SELECT topic, count(*) AS n_records, sum(coalesce(octet_length(value), 0))::BIGINT AS payload_bytes
  FROM (SELECT DISTINCT topic, "partition", "offset", value FROM network_posts) GROUP BY topic)
SELECT topic, n_deliveries, n_records, payload_bytes FROM deliveries JOIN records USING (topic);

-- Per run: outcomes, error rate, throughput, latency statistics, CPU and memory.
WITH a AS (SELECT DISTINCT * FROM request_log),
r AS (
  SELECT run_id, count(*) AS total, count(*) FILTER (WHERE status_code = 200) AS ok,
         (max(epoch_us(started_at) + coalesce(elapsed_s, 0) * 1e6) - min(epoch_us(started_at))) / 1e6 AS wall_s,
         avg(elapsed_s) FILTER (WHERE status_code = 200) AS latency_avg,
         min(elapsed_s) FILTER (WHERE status_code = 200) AS latency_min,
         max(elapsed_s) FILTER (WHERE status_code = 200) AS latency_max
  FROM a GROUP BY run_id
),
ok AS (SELECT run_id, elapsed_s, row_number() OVER (PARTITION BY run_id ORDER BY elapsed_s) - 1 AS pos,
              count(*) OVER (PARTITION BY run_id) AS k
       FROM a WHERE status_code = 200 AND elapsed_s IS NOT NULL),
p AS (SELECT run_id, elapsed_s AS latency_p95 FROM ok WHERE pos = least(floor(0.95 * k), k - 1)),
s AS (SELECT run_id, avg(cpu_percent) AS cpu_avg, max(cpu_percent) AS cpu_max,
             avg(rss_bytes) / 1048576 AS mem_avg_mb, max(rss_bytes) / 1048576 AS mem_max_mb
      FROM resource_samples GROUP BY run_id)
SELECT r.run_id, CAST(total AS BIGINT) AS total, CAST(ok AS BIGINT) AS ok, CAST(total - ok AS BIGINT) AS errors,
       100.0 * (total - ok) / total AS error_pct, wall_s, CASE WHEN wall_s <> 0 THEN ok / wall_s END AS throughput,
       latency_avg, latency_min, latency_max, latency_p95, cpu_avg, cpu_max, mem_avg_mb, mem_max_mb
FROM r LEFT JOIN p USING (run_id) LEFT JOIN s USING (run_id)

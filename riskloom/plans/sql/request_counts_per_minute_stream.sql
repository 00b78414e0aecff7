-- On-time and late requests per minute of submission time.
WITH r AS (SELECT DISTINCT request_id, submitted_at, received_at FROM score_requests),
f AS (SELECT date_trunc('minute', timezone('UTC', submitted_at)) AS window_start,
             epoch_us(received_at) - epoch_us(submitted_at) > 600000000 AS late FROM r)
SELECT window_start, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS n_on_time,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late
FROM f GROUP BY window_start

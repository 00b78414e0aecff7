-- Attempts per run, status and transport error (shipped-twice rows once).
SELECT run_id, status_code, error, CAST(count(*) AS BIGINT) AS n FROM (SELECT DISTINCT * FROM request_log) GROUP BY ALL

-- Month-to-month status transitions over distinct (ID, month, status) rows.
WITH r AS (SELECT DISTINCT ID, MONTHS_BALANCE, STATUS FROM credit_record WHERE STATUS IS NOT NULL),
p AS (SELECT a.STATUS AS from_status, b.STATUS AS to_status
      FROM r a JOIN r b ON a.ID = b.ID AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1),
c AS (SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY ALL)
SELECT from_status, to_status, n, n / sum(n) OVER (PARTITION BY from_status) AS share FROM c

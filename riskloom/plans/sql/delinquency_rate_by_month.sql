-- Distinct IDs with history and with a 60+ status, per relative month.
SELECT MONTHS_BALANCE,
       CAST(count(DISTINCT ID) AS BIGINT) AS accounts,
       CAST(count(DISTINCT CASE WHEN STATUS IN ('2', '3', '4', '5') THEN ID END) AS BIGINT) AS overdue_60,
       count(DISTINCT CASE WHEN STATUS IN ('2', '3', '4', '5') THEN ID END) / count(DISTINCT ID) AS rate
FROM credit_record GROUP BY MONTHS_BALANCE

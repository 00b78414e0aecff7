-- Per history ID: rows, month span, worst known status, distinct 60+ months.
SELECT ID, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(min(MONTHS_BALANCE) AS INTEGER) AS first_month, CAST(max(MONTHS_BALANCE) AS INTEGER) AS last_month,
       CASE max(CASE STATUS WHEN '5' THEN 8 WHEN '4' THEN 7 WHEN '3' THEN 6 WHEN '2' THEN 5 WHEN '1' THEN 4 WHEN '0' THEN 3 WHEN 'C' THEN 2 WHEN 'X' THEN 1 END) WHEN 8 THEN '5' WHEN 7 THEN '4' WHEN 6 THEN '3' WHEN 5 THEN '2' WHEN 4 THEN '1' WHEN 3 THEN '0' WHEN 2 THEN 'C' WHEN 1 THEN 'X' END AS worst_status,
       CAST(count(DISTINCT CASE WHEN STATUS IN ('2', '3', '4', '5') THEN MONTHS_BALANCE END) AS BIGINT) AS overdue_months
FROM credit_record GROUP BY ID

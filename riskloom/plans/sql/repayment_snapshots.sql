-- State of each ID in each month before its first default, and whether a default follows within twelve months.
WITH m AS (
  SELECT ID, MONTHS_BALANCE AS month, coalesce(bool_or(STATUS IN ('0', '1')), false) AS late, coalesce(bool_or(STATUS IN ('2', '3', '4', '5')), false) AS bad
  FROM credit_record GROUP BY ALL
),
f AS (SELECT ID, min(month) AS opened, min(month) FILTER (bad) AS first_bad FROM m GROUP BY ID)
SELECT a.ID, CAST(a.month AS INTEGER) AS as_of_month, CAST(a.month - any_value(f.opened) AS BIGINT) AS months_on_book,
       count(*) FILTER (b.late AND b.month > a.month - 12) AS late_months, CAST(a.month - max(b.month) FILTER (b.late) AS BIGINT) AS months_since_late,
       CAST(coalesce(any_value(f.first_bad) <= a.month + 12, false) AS INTEGER) AS TARGET
FROM m AS a JOIN f ON f.ID = a.ID JOIN m AS b ON b.ID = a.ID AND b.month <= a.month
WHERE a.month <= (SELECT max(MONTHS_BALANCE) - 12 FROM credit_record) AND (f.first_bad IS NULL OR f.first_bad > a.month)
GROUP BY a.ID, a.month

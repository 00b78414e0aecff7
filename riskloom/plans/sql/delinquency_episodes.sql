-- Unbroken spells of overdue months per ID, by months that do not follow another overdue one.
WITH m AS (
  SELECT ID, MONTHS_BALANCE AS month, max(STATUS) FILTER (STATUS IN ('2', '3', '4', '5')) AS worst FROM credit_record GROUP BY ALL
),
o AS (SELECT * FROM m WHERE worst IS NOT NULL),
s AS (
  SELECT ID, month, worst, (SELECT max(b.month) FROM o AS b WHERE b.ID = a.ID AND b.month <= a.month
    AND NOT EXISTS (SELECT 1 FROM o AS c WHERE c.ID = b.ID AND c.month = b.month - 1)) AS start_month
  FROM o AS a
)
SELECT s.ID, CAST(start_month AS INTEGER) AS start_month, CAST(max(month) AS INTEGER) AS end_month, count(*) AS n_months,
       max(worst) AS worst_status, max(month) < any_value(last) AS ended
FROM s JOIN (SELECT ID, max(month) AS last FROM m GROUP BY ID) AS l ON s.ID = l.ID GROUP BY s.ID, start_month

-- Risk label per history ID: 1 when any status is exactly a 60+ days overdue code.
WITH labels AS (
  SELECT ID, CAST(max(CASE WHEN STATUS IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS INTEGER) AS TARGET
  FROM credit_record WHERE ID IS NOT NULL GROUP BY ID
)
SELECT ID, TARGET FROM labels

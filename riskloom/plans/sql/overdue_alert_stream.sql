-- The first overdue row of every applicant whose first complete decision is an approval.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY prediction_id) AS k FROM approval_prediction
  WHERE applicant_id IS NOT NULL AND model_id IS NOT NULL AND approval_result IS NOT NULL
),
h AS (SELECT *, row_number() OVER () AS rn FROM credit_record),
o AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY rn) AS k FROM h WHERE STATUS IN ('2', '3', '4', '5'))
SELECT o.ID, d.prediction_id, d.model_id, CAST(o.MONTHS_BALANCE AS INTEGER) AS alert_month, o.STATUS AS alert_status
FROM o JOIN d ON d.applicant_id = o.ID WHERE o.k = 1 AND d.k = 1 AND d.approval_result = 'Approved'

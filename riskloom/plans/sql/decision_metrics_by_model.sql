-- Stored decisions against the repayment label, per model.
WITH labels AS (
  SELECT ID, CAST(max(CASE WHEN STATUS IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS INTEGER) AS TARGET
  FROM credit_record WHERE ID IS NOT NULL GROUP BY ID
),
s AS (SELECT p.model_id, l.TARGET AS y, CASE WHEN p.approval_result = 'Rejected' THEN 1 ELSE 0 END AS yhat
      FROM approval_prediction p JOIN labels l ON p.applicant_id = l.ID
      WHERE p.approval_result IN ('Approved', 'Rejected')),
c AS (SELECT model_id, count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn, count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn
      FROM s GROUP BY model_id)
SELECT model_id, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS roc_auc
FROM c

-- Daily approvals, rejections and approval rate per model.
SELECT CAST(timezone('UTC', prediction_date) AS DATE) AS day, model_id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE approval_result = 'Approved') AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE approval_result = 'Rejected') AS BIGINT) AS rejected,
       CAST(count(*) - count(*) FILTER (WHERE approval_result = 'Approved') - count(*) FILTER (WHERE approval_result = 'Rejected') AS BIGINT) AS other,
       count(*) FILTER (WHERE approval_result = 'Approved') / count(*) AS approval_rate
FROM approval_prediction WHERE prediction_date IS NOT NULL GROUP BY ALL

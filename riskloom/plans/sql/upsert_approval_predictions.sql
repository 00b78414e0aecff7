-- First decision per applicant merged into an empty store; missing dates get the load time.
SELECT prediction_id, applicant_id, model_id, approval_result, risk_category,
       coalesce(prediction_date, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS prediction_date
FROM approval_prediction
WHERE applicant_id IS NOT NULL AND model_id IS NOT NULL AND approval_result IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY prediction_id) = 1

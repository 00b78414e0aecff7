-- Values repeated in primary-key and unique columns.
SELECT 'app_users' AS table_name, 'user_id' AS column_name, 'primary_key' AS rule, CAST(user_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - 1 AS BIGINT) AS extra_rows FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'applicant_details' AS table_name, 'applicant_id' AS column_name, 'primary_key' AS rule, CAST(applicant_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - 1 AS BIGINT) AS extra_rows FROM applicant_details WHERE applicant_id IS NOT NULL GROUP BY applicant_id HAVING count(*) > 1
UNION ALL SELECT 'credit_history' AS table_name, 'history_id' AS column_name, 'primary_key' AS rule, CAST(history_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - 1 AS BIGINT) AS extra_rows FROM credit_history WHERE history_id IS NOT NULL GROUP BY history_id HAVING count(*) > 1
UNION ALL SELECT 'ml_model' AS table_name, 'model_id' AS column_name, 'primary_key' AS rule, CAST(model_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - 1 AS BIGINT) AS extra_rows FROM ml_model WHERE model_id IS NOT NULL GROUP BY model_id HAVING count(*) > 1
UNION ALL SELECT 'approval_prediction' AS table_name, 'prediction_id' AS column_name, 'primary_key' AS rule, CAST(prediction_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - 1 AS BIGINT) AS extra_rows FROM approval_prediction WHERE prediction_id IS NOT NULL GROUP BY prediction_id HAVING count(*) > 1
UNION ALL SELECT 'app_users' AS table_name, 'email' AS column_name, 'unique' AS rule, CAST(email AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - 1 AS BIGINT) AS extra_rows FROM app_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'approval_prediction' AS table_name, 'applicant_id' AS column_name, 'unique' AS rule, CAST(applicant_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - 1 AS BIGINT) AS extra_rows FROM approval_prediction WHERE applicant_id IS NOT NULL GROUP BY applicant_id HAVING count(*) > 1

-- Child values without a parent, per foreign key.
SELECT 'applicant_details' AS child_table, 'user_id' AS child_column, 'app_users' AS parent_table, CAST(user_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS n_rows FROM applicant_details WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'credit_history' AS child_table, 'applicant_id' AS child_column, 'applicant_details' AS parent_table, CAST(applicant_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS n_rows FROM credit_history WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicant_details WHERE applicant_id IS NOT NULL) GROUP BY applicant_id
UNION ALL SELECT 'approval_prediction' AS child_table, 'applicant_id' AS child_column, 'applicant_details' AS parent_table, CAST(applicant_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS n_rows FROM approval_prediction WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicant_details WHERE applicant_id IS NOT NULL) GROUP BY applicant_id
UNION ALL SELECT 'approval_prediction' AS child_table, 'model_id' AS child_column, 'ml_model' AS parent_table, CAST(model_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS n_rows FROM approval_prediction WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM ml_model WHERE model_id IS NOT NULL) GROUP BY model_id

-- Violations of every declared rule of the app database, zeros included.
SELECT 'app_users' AS table_name, 'name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS n_violations FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'email' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS n_violations FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'password_hash' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE password_hash IS NULL) AS BIGINT) AS n_violations FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'role' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE role IS NULL) AS BIGINT) AS n_violations FROM app_users
UNION ALL SELECT 'applicant_details' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_violations FROM applicant_details
UNION ALL SELECT 'credit_history' AS table_name, 'applicant_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE applicant_id IS NULL) AS BIGINT) AS n_violations FROM credit_history
UNION ALL SELECT 'ml_model' AS table_name, 'model_name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE model_name IS NULL) AS BIGINT) AS n_violations FROM ml_model
UNION ALL SELECT 'ml_model' AS table_name, 'algorithm_type' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE algorithm_type IS NULL) AS BIGINT) AS n_violations FROM ml_model
UNION ALL SELECT 'approval_prediction' AS table_name, 'applicant_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE applicant_id IS NULL) AS BIGINT) AS n_violations FROM approval_prediction
UNION ALL SELECT 'approval_prediction' AS table_name, 'model_id' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE model_id IS NULL) AS BIGINT) AS n_violations FROM approval_prediction
UNION ALL SELECT 'approval_prediction' AS table_name, 'approval_result' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE approval_result IS NULL) AS BIGINT) AS n_violations FROM approval_prediction
UNION ALL SELECT 'app_users', 'name', 'max_length', CAST(count(*) FILTER (WHERE length(name) > 100) AS BIGINT) FROM app_users
UNION ALL SELECT 'app_users', 'email', 'max_length', CAST(count(*) FILTER (WHERE length(email) > 150) AS BIGINT) FROM app_users
UNION ALL SELECT 'app_users', 'password_hash', 'max_length', CAST(count(*) FILTER (WHERE length(password_hash) > 255) AS BIGINT) FROM app_users
UNION ALL SELECT 'app_users', 'role', 'max_length', CAST(count(*) FILTER (WHERE length(role) > 50) AS BIGINT) FROM app_users
UNION ALL SELECT 'applicant_details', 'income_type', 'max_length', CAST(count(*) FILTER (WHERE length(income_type) > 50) AS BIGINT) FROM applicant_details
UNION ALL SELECT 'applicant_details', 'education_type', 'max_length', CAST(count(*) FILTER (WHERE length(education_type) > 50) AS BIGINT) FROM applicant_details
UNION ALL SELECT 'applicant_details', 'family_status', 'max_length', CAST(count(*) FILTER (WHERE length(family_status) > 50) AS BIGINT) FROM applicant_details
UNION ALL SELECT 'applicant_details', 'housing_type', 'max_length', CAST(count(*) FILTER (WHERE length(housing_type) > 50) AS BIGINT) FROM applicant_details
UNION ALL SELECT 'credit_history', 'payment_status', 'max_length', CAST(count(*) FILTER (WHERE length(payment_status) > 5) AS BIGINT) FROM credit_history
UNION ALL SELECT 'credit_history', 'overdue_status', 'max_length', CAST(count(*) FILTER (WHERE length(overdue_status) > 50) AS BIGINT) FROM credit_history
UNION ALL SELECT 'ml_model', 'model_name', 'max_length', CAST(count(*) FILTER (WHERE length(model_name) > 100) AS BIGINT) FROM ml_model
UNION ALL SELECT 'ml_model', 'algorithm_type', 'max_length', CAST(count(*) FILTER (WHERE length(algorithm_type) > 50) AS BIGINT) FROM ml_model
UNION ALL SELECT 'ml_model', 'model_file', 'max_length', CAST(count(*) FILTER (WHERE length(model_file) > 255) AS BIGINT) FROM ml_model
UNION ALL SELECT 'approval_prediction', 'approval_result', 'max_length', CAST(count(*) FILTER (WHERE length(approval_result) > 20) AS BIGINT) FROM approval_prediction
UNION ALL SELECT 'approval_prediction', 'risk_category', 'max_length', CAST(count(*) FILTER (WHERE length(risk_category) > 20) AS BIGINT) FROM approval_prediction
UNION ALL SELECT 'app_users', 'user_id', 'primary_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
UNION ALL SELECT 'applicant_details', 'applicant_id', 'primary_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM applicant_details WHERE applicant_id IS NOT NULL GROUP BY applicant_id HAVING count(*) > 1)
UNION ALL SELECT 'credit_history', 'history_id', 'primary_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM credit_history WHERE history_id IS NOT NULL GROUP BY history_id HAVING count(*) > 1)
UNION ALL SELECT 'ml_model', 'model_id', 'primary_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM ml_model WHERE model_id IS NOT NULL GROUP BY model_id HAVING count(*) > 1)
UNION ALL SELECT 'approval_prediction', 'prediction_id', 'primary_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM approval_prediction WHERE prediction_id IS NOT NULL GROUP BY prediction_id HAVING count(*) > 1)
UNION ALL SELECT 'app_users', 'email', 'unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM app_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'approval_prediction', 'applicant_id', 'unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM approval_prediction WHERE applicant_id IS NOT NULL GROUP BY applicant_id HAVING count(*) > 1)
UNION ALL SELECT 'applicant_details', 'user_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM applicant_details WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'credit_history', 'applicant_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM credit_history WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicant_details WHERE applicant_id IS NOT NULL)
UNION ALL SELECT 'approval_prediction', 'applicant_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM approval_prediction WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicant_details WHERE applicant_id IS NOT NULL)
UNION ALL SELECT 'approval_prediction', 'model_id', 'foreign_key', CAST(count(*) AS BIGINT) FROM approval_prediction WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM ml_model WHERE model_id IS NOT NULL)

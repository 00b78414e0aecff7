-- NOT NULL and maximum-length violations of the app's declared columns.
SELECT 'app_users' AS table_name, 'name' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS n_violations FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'email' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS n_violations FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'password_hash' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE password_hash IS NULL) AS BIGINT) AS n_violations FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'role' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE role IS NULL) AS BIGINT) AS n_violations FROM app_users
UNION ALL SELECT 'applicant_details' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_violations FROM applicant_details
UNION ALL SELECT 'credit_history' AS table_name, 'applicant_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE applicant_id IS NULL) AS BIGINT) AS n_violations FROM credit_history
UNION ALL SELECT 'ml_model' AS table_name, 'model_name' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE model_name IS NULL) AS BIGINT) AS n_violations FROM ml_model
UNION ALL SELECT 'ml_model' AS table_name, 'algorithm_type' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE algorithm_type IS NULL) AS BIGINT) AS n_violations FROM ml_model
UNION ALL SELECT 'approval_prediction' AS table_name, 'applicant_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE applicant_id IS NULL) AS BIGINT) AS n_violations FROM approval_prediction
UNION ALL SELECT 'approval_prediction' AS table_name, 'model_id' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE model_id IS NULL) AS BIGINT) AS n_violations FROM approval_prediction
UNION ALL SELECT 'approval_prediction' AS table_name, 'approval_result' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_chars, CAST(count(*) FILTER (WHERE approval_result IS NULL) AS BIGINT) AS n_violations FROM approval_prediction
UNION ALL SELECT 'app_users', 'name', 'max_length', 100, CAST(count(*) FILTER (WHERE length(name) > 100) AS BIGINT) FROM app_users
UNION ALL SELECT 'app_users', 'email', 'max_length', 150, CAST(count(*) FILTER (WHERE length(email) > 150) AS BIGINT) FROM app_users
UNION ALL SELECT 'app_users', 'password_hash', 'max_length', 255, CAST(count(*) FILTER (WHERE length(password_hash) > 255) AS BIGINT) FROM app_users
UNION ALL SELECT 'app_users', 'role', 'max_length', 50, CAST(count(*) FILTER (WHERE length(role) > 50) AS BIGINT) FROM app_users
UNION ALL SELECT 'applicant_details', 'income_type', 'max_length', 50, CAST(count(*) FILTER (WHERE length(income_type) > 50) AS BIGINT) FROM applicant_details
UNION ALL SELECT 'applicant_details', 'education_type', 'max_length', 50, CAST(count(*) FILTER (WHERE length(education_type) > 50) AS BIGINT) FROM applicant_details
UNION ALL SELECT 'applicant_details', 'family_status', 'max_length', 50, CAST(count(*) FILTER (WHERE length(family_status) > 50) AS BIGINT) FROM applicant_details
UNION ALL SELECT 'applicant_details', 'housing_type', 'max_length', 50, CAST(count(*) FILTER (WHERE length(housing_type) > 50) AS BIGINT) FROM applicant_details
UNION ALL SELECT 'credit_history', 'payment_status', 'max_length', 5, CAST(count(*) FILTER (WHERE length(payment_status) > 5) AS BIGINT) FROM credit_history
UNION ALL SELECT 'credit_history', 'overdue_status', 'max_length', 50, CAST(count(*) FILTER (WHERE length(overdue_status) > 50) AS BIGINT) FROM credit_history
UNION ALL SELECT 'ml_model', 'model_name', 'max_length', 100, CAST(count(*) FILTER (WHERE length(model_name) > 100) AS BIGINT) FROM ml_model
UNION ALL SELECT 'ml_model', 'algorithm_type', 'max_length', 50, CAST(count(*) FILTER (WHERE length(algorithm_type) > 50) AS BIGINT) FROM ml_model
UNION ALL SELECT 'ml_model', 'model_file', 'max_length', 255, CAST(count(*) FILTER (WHERE length(model_file) > 255) AS BIGINT) FROM ml_model
UNION ALL SELECT 'approval_prediction', 'approval_result', 'max_length', 20, CAST(count(*) FILTER (WHERE length(approval_result) > 20) AS BIGINT) FROM approval_prediction
UNION ALL SELECT 'approval_prediction', 'risk_category', 'max_length', 20, CAST(count(*) FILTER (WHERE length(risk_category) > 20) AS BIGINT) FROM approval_prediction

-- Rows and columns of the two raw files.
SELECT 'application_record' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 18 AS n_cols FROM application_record
UNION ALL SELECT 'credit_record', CAST(count(*) AS BIGINT), 3 FROM credit_record

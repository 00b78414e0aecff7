-- Value frequencies of four applicant categories and the payment status.
WITH longf AS (
  SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS value FROM application_record
  UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS value FROM application_record
  UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS value FROM application_record
  UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS value FROM application_record
  UNION ALL SELECT 'STATUS', STATUS FROM credit_record
),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM longf WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank FROM c

-- Bar-chart counts in order of first appearance.
WITH app AS (SELECT *, row_number() OVER () AS rn FROM application_record),
longf AS (
  SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS value, rn FROM app
  UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS value, rn FROM app
  UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS value, rn FROM app
),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS n, min(rn) AS first_rn FROM longf WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_rn) AS INTEGER) AS position FROM c

-- Rows at each stage from raw files to the train and test sets.
WITH app AS (SELECT *, row_number() OVER () AS rn FROM application_record),
first_app AS (
  SELECT ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_BIRTH, DAYS_EMPLOYED, FLAG_MOBIL, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY rn) AS k FROM app) WHERE k = 1
),
labels AS (
  SELECT ID, CAST(max(CASE WHEN STATUS IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS INTEGER) AS TARGET
  FROM credit_record WHERE ID IS NOT NULL GROUP BY ID
),
labelled AS (SELECT f.*, l.TARGET FROM first_app f JOIN labels l ON f.ID = l.ID),
n AS (SELECT count(*) AS n FROM labelled)
SELECT 'applications_raw' AS stage, CAST(count(*) AS BIGINT) AS n FROM application_record
UNION ALL SELECT 'credit_raw', CAST(count(*) AS BIGINT) FROM credit_record
UNION ALL SELECT 'applications_dedup', CAST(count(DISTINCT ID) AS BIGINT) FROM application_record
UNION ALL SELECT 'labelled', CAST(n AS BIGINT) FROM n
UNION ALL SELECT 'test', CAST(ceil(0.2 * n) AS BIGINT) FROM n
UNION ALL SELECT 'train', CAST(n - ceil(0.2 * n) AS BIGINT) FROM n

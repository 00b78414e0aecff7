-- Dummy levels per categorical column, by code point, the first without a column.
WITH app AS (SELECT *, row_number() OVER () AS rn FROM application_record),
first_app AS (
  SELECT ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_BIRTH, DAYS_EMPLOYED, FLAG_MOBIL, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY rn) AS k FROM app) WHERE k = 1
),
labels AS (
  SELECT ID, CAST(max(CASE WHEN STATUS IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS INTEGER) AS TARGET
  FROM credit_record WHERE ID IS NOT NULL GROUP BY ID
),
labelled AS (SELECT f.*, l.TARGET FROM first_app f JOIN labels l ON f.ID = l.ID),
levels AS (
  SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS level FROM labelled
  UNION SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS level FROM labelled
  UNION SELECT 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS level FROM labelled
  UNION SELECT 'NAME_HOUSING_TYPE' AS column_name, NAME_HOUSING_TYPE AS level FROM labelled
  UNION SELECT 'OCCUPATION_TYPE' AS column_name, coalesce(OCCUPATION_TYPE, 'Unknown') AS level FROM labelled
),
ranked AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS position
           FROM levels WHERE level IS NOT NULL)
SELECT column_name, level, position, CASE WHEN position > 1 THEN column_name || '_' || level END AS feature_name FROM ranked

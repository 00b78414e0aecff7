-- IDs with repeated rows: rows, distinct versions, exact copies, first income.
WITH app AS (SELECT *, row_number() OVER () AS rn FROM application_record),
first_app AS (
  SELECT ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_BIRTH, DAYS_EMPLOYED, FLAG_MOBIL, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY rn) AS k FROM app) WHERE k = 1
),
n AS (SELECT ID, count(*) AS n_rows FROM application_record GROUP BY ID HAVING count(*) >= 2),
v AS (SELECT ID, count(*) AS n_versions FROM (SELECT DISTINCT ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_BIRTH, DAYS_EMPLOYED, FLAG_MOBIL, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS FROM application_record) GROUP BY ID)
SELECT n.ID, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_versions AS BIGINT) AS n_versions,
       CAST(n_rows - n_versions AS BIGINT) AS exact_copies, f.AMT_INCOME_TOTAL AS first_income
FROM n JOIN v USING (ID) JOIN first_app f USING (ID)

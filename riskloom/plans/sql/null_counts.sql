-- Missing values per applicant column, profile years included.
WITH prof AS (
  SELECT *, CAST(floor(-DAYS_BIRTH / 365) AS INTEGER) AS AGE_YEARS,
         CASE WHEN -DAYS_EMPLOYED / 365 >= 0 THEN -DAYS_EMPLOYED / 365 END AS EMPLOYED_YEARS
  FROM application_record
)
SELECT 'ID' AS column_name, CAST(count(*) - count(ID) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'CODE_GENDER' AS column_name, CAST(count(*) - count(CODE_GENDER) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, CAST(count(*) - count(FLAG_OWN_CAR) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, CAST(count(*) - count(FLAG_OWN_REALTY) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'CNT_CHILDREN' AS column_name, CAST(count(*) - count(CNT_CHILDREN) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS column_name, CAST(count(*) - count(AMT_INCOME_TOTAL) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, CAST(count(*) - count(NAME_INCOME_TYPE) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, CAST(count(*) - count(NAME_EDUCATION_TYPE) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, CAST(count(*) - count(NAME_FAMILY_STATUS) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, CAST(count(*) - count(NAME_HOUSING_TYPE) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'DAYS_BIRTH' AS column_name, CAST(count(*) - count(DAYS_BIRTH) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'DAYS_EMPLOYED' AS column_name, CAST(count(*) - count(DAYS_EMPLOYED) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'FLAG_MOBIL' AS column_name, CAST(count(*) - count(FLAG_MOBIL) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'FLAG_WORK_PHONE' AS column_name, CAST(count(*) - count(FLAG_WORK_PHONE) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'FLAG_PHONE' AS column_name, CAST(count(*) - count(FLAG_PHONE) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'FLAG_EMAIL' AS column_name, CAST(count(*) - count(FLAG_EMAIL) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, CAST(count(*) - count(OCCUPATION_TYPE) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'CNT_FAM_MEMBERS' AS column_name, CAST(count(*) - count(CNT_FAM_MEMBERS) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'AGE_YEARS' AS column_name, CAST(count(*) - count(AGE_YEARS) AS BIGINT) AS n_null FROM prof
UNION ALL SELECT 'EMPLOYED_YEARS' AS column_name, CAST(count(*) - count(EMPLOYED_YEARS) AS BIGINT) AS n_null FROM prof

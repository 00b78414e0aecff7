-- Type and non-null count of each applicant-file column.
SELECT 'ID' AS column_name, 1 AS position, 'bigint' AS data_type, CAST(count(ID) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'CODE_GENDER' AS column_name, 2 AS position, 'string' AS data_type, CAST(count(CODE_GENDER) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, 3 AS position, 'string' AS data_type, CAST(count(FLAG_OWN_CAR) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, 4 AS position, 'string' AS data_type, CAST(count(FLAG_OWN_REALTY) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'CNT_CHILDREN' AS column_name, 5 AS position, 'int' AS data_type, CAST(count(CNT_CHILDREN) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS column_name, 6 AS position, 'double' AS data_type, CAST(count(AMT_INCOME_TOTAL) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, 7 AS position, 'string' AS data_type, CAST(count(NAME_INCOME_TYPE) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, 8 AS position, 'string' AS data_type, CAST(count(NAME_EDUCATION_TYPE) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, 9 AS position, 'string' AS data_type, CAST(count(NAME_FAMILY_STATUS) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, 10 AS position, 'string' AS data_type, CAST(count(NAME_HOUSING_TYPE) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'DAYS_BIRTH' AS column_name, 11 AS position, 'int' AS data_type, CAST(count(DAYS_BIRTH) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'DAYS_EMPLOYED' AS column_name, 12 AS position, 'int' AS data_type, CAST(count(DAYS_EMPLOYED) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'FLAG_MOBIL' AS column_name, 13 AS position, 'int' AS data_type, CAST(count(FLAG_MOBIL) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'FLAG_WORK_PHONE' AS column_name, 14 AS position, 'int' AS data_type, CAST(count(FLAG_WORK_PHONE) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'FLAG_PHONE' AS column_name, 15 AS position, 'int' AS data_type, CAST(count(FLAG_PHONE) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'FLAG_EMAIL' AS column_name, 16 AS position, 'int' AS data_type, CAST(count(FLAG_EMAIL) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, 17 AS position, 'string' AS data_type, CAST(count(OCCUPATION_TYPE) AS BIGINT) AS non_null FROM application_record
UNION ALL SELECT 'CNT_FAM_MEMBERS' AS column_name, 18 AS position, 'double' AS data_type, CAST(count(CNT_FAM_MEMBERS) AS BIGINT) AS non_null FROM application_record

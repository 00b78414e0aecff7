-- Fields of the app's applicant rows that disagree with the raw file's first row.
WITH app AS (SELECT *, row_number() OVER () AS rn FROM application_record),
first_app AS (
  SELECT ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_BIRTH, DAYS_EMPLOYED, FLAG_MOBIL, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY rn) AS k FROM app) WHERE k = 1
),
m AS (
  SELECT d.applicant_id, 'income_type' AS field, CAST(d.income_type AS VARCHAR) AS detail_value, CAST(f.NAME_INCOME_TYPE AS VARCHAR) AS record_value FROM applicant_details d JOIN first_app f ON d.applicant_id = f.ID
  UNION ALL SELECT d.applicant_id, 'education_type' AS field, CAST(d.education_type AS VARCHAR) AS detail_value, CAST(f.NAME_EDUCATION_TYPE AS VARCHAR) AS record_value FROM applicant_details d JOIN first_app f ON d.applicant_id = f.ID
  UNION ALL SELECT d.applicant_id, 'family_status' AS field, CAST(d.family_status AS VARCHAR) AS detail_value, CAST(f.NAME_FAMILY_STATUS AS VARCHAR) AS record_value FROM applicant_details d JOIN first_app f ON d.applicant_id = f.ID
  UNION ALL SELECT d.applicant_id, 'housing_type' AS field, CAST(d.housing_type AS VARCHAR) AS detail_value, CAST(f.NAME_HOUSING_TYPE AS VARCHAR) AS record_value FROM applicant_details d JOIN first_app f ON d.applicant_id = f.ID
  UNION ALL SELECT d.applicant_id, 'employment_days' AS field, CAST(d.employment_days AS VARCHAR) AS detail_value, CAST(f.DAYS_EMPLOYED AS VARCHAR) AS record_value FROM applicant_details d JOIN first_app f ON d.applicant_id = f.ID
)
SELECT DISTINCT applicant_id, field, detail_value, record_value FROM m WHERE detail_value IS DISTINCT FROM record_value

-- Age and employment years per applicant with both placeholder treatments.
WITH app AS (SELECT *, row_number() OVER () AS rn FROM application_record),
first_app AS (
  SELECT ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_BIRTH, DAYS_EMPLOYED, FLAG_MOBIL, FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY rn) AS k FROM app) WHERE k = 1
)
SELECT ID, CAST(floor(-DAYS_BIRTH / 365) AS INTEGER) AS AGE_YEARS,
       -DAYS_EMPLOYED / 365 AS EMPLOYED_YEARS,
       CASE WHEN -DAYS_EMPLOYED / 365 >= 0 THEN -DAYS_EMPLOYED / 365 END AS EMPLOYED_YEARS_PROFILE,
       CASE WHEN -DAYS_EMPLOYED / 365 < 0 THEN 0.0 ELSE -DAYS_EMPLOYED / 365 END AS EMPLOYED_YEARS_TRAIN
FROM first_app

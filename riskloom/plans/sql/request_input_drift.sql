-- Distance between the valid requests of each month and the labelled applicants, per form field.
WITH checked AS (
  SELECT *, list_filter([
    CASE WHEN gender IS NULL OR gender = '' THEN 'gender:missing' WHEN NOT coalesce(gender IN ('M', 'F'), false) THEN 'gender:invalid' END,
    CASE WHEN age IS NULL OR age = '' THEN 'age:missing' WHEN NOT coalesce(regexp_full_match(age, '[0-9]+') AND TRY_CAST(age AS DECIMAL(38, 0)) BETWEEN 18 AND 100, false) THEN 'age:invalid' END,
    CASE WHEN own_car IS NULL OR own_car = '' THEN 'own_car:missing' WHEN NOT coalesce(own_car IN ('Y', 'N'), false) THEN 'own_car:invalid' END,
    CASE WHEN own_realty IS NULL OR own_realty = '' THEN 'own_realty:missing' WHEN NOT coalesce(own_realty IN ('Y', 'N'), false) THEN 'own_realty:invalid' END,
    CASE WHEN children IS NULL OR children = '' THEN 'children:missing' WHEN NOT coalesce(regexp_full_match(children, '[0-9]+'), false) THEN 'children:invalid' END,
    CASE WHEN family_members IS NULL OR family_members = '' THEN 'family_members:missing' WHEN NOT coalesce(regexp_full_match(family_members, '[0-9]+') AND TRY_CAST(family_members AS DECIMAL(38, 0)) >= 1, false) THEN 'family_members:invalid' END,
    CASE WHEN income IS NULL OR income = '' THEN 'income:missing' WHEN NOT coalesce(regexp_full_match(income, '[0-9]+(\.[0-9]{1,2})?'), false) THEN 'income:invalid' END,
    CASE WHEN income_type IS NULL OR income_type = '' THEN 'income_type:missing' WHEN NOT coalesce(income_type IN (SELECT NAME_INCOME_TYPE FROM application_record WHERE NAME_INCOME_TYPE IS NOT NULL), false) THEN 'income_type:invalid' END,
    CASE WHEN education_type IS NULL OR education_type = '' THEN 'education_type:missing' WHEN NOT coalesce(education_type IN (SELECT NAME_EDUCATION_TYPE FROM application_record WHERE NAME_EDUCATION_TYPE IS NOT NULL), false) THEN 'education_type:invalid' END,
    CASE WHEN family_status IS NULL OR family_status = '' THEN 'family_status:missing' WHEN NOT coalesce(family_status IN (SELECT NAME_FAMILY_STATUS FROM application_record WHERE NAME_FAMILY_STATUS IS NOT NULL), false) THEN 'family_status:invalid' END,
    CASE WHEN housing_type IS NULL OR housing_type = '' THEN 'housing_type:missing' WHEN NOT coalesce(housing_type IN (SELECT NAME_HOUSING_TYPE FROM application_record WHERE NAME_HOUSING_TYPE IS NOT NULL), false) THEN 'housing_type:invalid' END,
    CASE WHEN occupation_type IS NULL OR occupation_type = '' THEN 'occupation_type:missing' WHEN NOT coalesce(occupation_type IN (SELECT OCCUPATION_TYPE FROM application_record WHERE OCCUPATION_TYPE IS NOT NULL UNION SELECT 'Unknown'), false) THEN 'occupation_type:invalid' END,
    CASE WHEN employed_years IS NULL OR employed_years = '' THEN 'employed_years:missing' WHEN NOT coalesce(regexp_full_match(employed_years, '[0-9]+(\.[0-9])?'), false) THEN 'employed_years:invalid' END,
    CASE WHEN work_phone IS NULL OR work_phone = '' THEN 'work_phone:missing' WHEN NOT coalesce(work_phone IN ('Y', 'N'), false) THEN 'work_phone:invalid' END,
    CASE WHEN phone IS NULL OR phone = '' THEN 'phone:missing' WHEN NOT coalesce(phone IN ('Y', 'N'), false) THEN 'phone:invalid' END,
    CASE WHEN email IS NULL OR email = '' THEN 'email:missing' WHEN NOT coalesce(email IN ('Y', 'N'), false) THEN 'email:invalid' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT * FROM score_requests)
),
valid AS (SELECT *, CAST(date_trunc('month', submitted_at) AS DATE) AS month FROM checked WHERE len(reasons) = 0),
app AS (SELECT *, row_number() OVER () AS rn FROM application_record),
known AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY rn) AS k FROM app)
  WHERE k = 1 AND ID IN (SELECT ID FROM credit_record)
),
sent_number AS (
  SELECT month, 'age' AS field, CAST(age AS DOUBLE) AS v FROM valid
  UNION ALL SELECT month, 'children' AS field, CAST(children AS DOUBLE) AS v FROM valid
  UNION ALL SELECT month, 'family_members' AS field, CAST(family_members AS DOUBLE) AS v FROM valid
  UNION ALL SELECT month, 'income' AS field, CAST(income AS DOUBLE) AS v FROM valid
  UNION ALL SELECT month, 'employed_years' AS field, CAST(employed_years AS DOUBLE) AS v FROM valid
),
known_number AS (
  SELECT 'age' AS field, CAST(floor(-DAYS_BIRTH / 365) AS DOUBLE) AS v FROM known
  UNION ALL SELECT 'children' AS field, CAST(CNT_CHILDREN AS DOUBLE) AS v FROM known
  UNION ALL SELECT 'family_members' AS field, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS v FROM known
  UNION ALL SELECT 'income' AS field, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS v FROM known
  UNION ALL SELECT 'employed_years' AS field, CAST(greatest(-DAYS_EMPLOYED / 365, 0) AS DOUBLE) AS v FROM known
),
sent_level AS (
  SELECT month, 'gender' AS field, gender AS v FROM valid
  UNION ALL SELECT month, 'own_car' AS field, own_car AS v FROM valid
  UNION ALL SELECT month, 'own_realty' AS field, own_realty AS v FROM valid
  UNION ALL SELECT month, 'income_type' AS field, income_type AS v FROM valid
  UNION ALL SELECT month, 'education_type' AS field, education_type AS v FROM valid
  UNION ALL SELECT month, 'family_status' AS field, family_status AS v FROM valid
  UNION ALL SELECT month, 'housing_type' AS field, housing_type AS v FROM valid
  UNION ALL SELECT month, 'occupation_type' AS field, occupation_type AS v FROM valid
  UNION ALL SELECT month, 'work_phone' AS field, work_phone AS v FROM valid
  UNION ALL SELECT month, 'phone' AS field, phone AS v FROM valid
  UNION ALL SELECT month, 'email' AS field, email AS v FROM valid
),
known_level AS (
  SELECT 'gender' AS field, CODE_GENDER AS v FROM known
  UNION ALL SELECT 'own_car' AS field, FLAG_OWN_CAR AS v FROM known
  UNION ALL SELECT 'own_realty' AS field, FLAG_OWN_REALTY AS v FROM known
  UNION ALL SELECT 'income_type' AS field, NAME_INCOME_TYPE AS v FROM known
  UNION ALL SELECT 'education_type' AS field, NAME_EDUCATION_TYPE AS v FROM known
  UNION ALL SELECT 'family_status' AS field, NAME_FAMILY_STATUS AS v FROM known
  UNION ALL SELECT 'housing_type' AS field, NAME_HOUSING_TYPE AS v FROM known
  UNION ALL SELECT 'occupation_type' AS field, coalesce(OCCUPATION_TYPE, 'Unknown') AS v FROM known
  UNION ALL SELECT 'work_phone' AS field, CASE WHEN FLAG_WORK_PHONE = 1 THEN 'Y' ELSE 'N' END AS v FROM known
  UNION ALL SELECT 'phone' AS field, CASE WHEN FLAG_PHONE = 1 THEN 'Y' ELSE 'N' END AS v FROM known
  UNION ALL SELECT 'email' AS field, CASE WHEN FLAG_EMAIL = 1 THEN 'Y' ELSE 'N' END AS v FROM known
),
months AS (SELECT month, count(*) AS n_requests FROM valid GROUP BY month),
total AS (SELECT count(*) AS n_known FROM known),
numbers AS (
  SELECT month, field, v, sum(n) AS n, sum(k) AS k FROM (
    SELECT month, field, v, 1 AS n, 0 AS k FROM sent_number
    UNION ALL SELECT month, field, v, 0, 1 FROM known_number, months
  ) WHERE v IS NOT NULL GROUP BY ALL
),
levels AS (
  SELECT month, field, v, sum(n) AS n, sum(k) AS k FROM (
    SELECT month, field, v, 1 AS n, 0 AS k FROM sent_level
    UNION ALL SELECT month, field, v, 0, 1 FROM known_level, months
  ) GROUP BY ALL
),
summed AS (
  SELECT month, field, sum(n) OVER w AS n, sum(k) OVER w AS k FROM numbers WINDOW w AS (PARTITION BY month, field ORDER BY v)
)
SELECT month, field, CAST(n_requests AS BIGINT) AS n_requests, max(abs(n / n_requests - k / n_known)) AS distance
FROM summed JOIN months USING (month), total GROUP BY ALL
UNION ALL
SELECT month, field, CAST(n_requests AS BIGINT), sum(abs(n / n_requests - k / n_known)) / 2
FROM levels JOIN months USING (month), total GROUP BY ALL

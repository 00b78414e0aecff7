-- New decisions numbered after the stored prediction ids.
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
cand AS (SELECT request_id, applicant_id, received_at FROM checked
         WHERE len(reasons) = 0 AND applicant_id IS NOT NULL
           AND applicant_id NOT IN (SELECT applicant_id FROM approval_prediction WHERE applicant_id IS NOT NULL)),
kept AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY received_at, request_id) = 1)
SELECT request_id, applicant_id,
       CAST((SELECT coalesce(max(prediction_id), 0) FROM approval_prediction)
            + row_number() OVER (ORDER BY received_at, request_id) AS BIGINT) AS prediction_id
FROM kept

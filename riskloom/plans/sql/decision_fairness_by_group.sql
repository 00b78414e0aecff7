-- Approval rates per model and applicant group.
WITH app AS (SELECT *, row_number() OVER () AS rn FROM application_record),
first_app AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY rn) AS k FROM app) WHERE k = 1),
label AS (SELECT ID, max(CASE WHEN STATUS IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS target FROM credit_record GROUP BY ID),
d AS (
  SELECT p.model_id, p.approval_result = 'Approved' AS approved, coalesce(l.target = 0, false) AS safe, a.*
  FROM approval_prediction AS p JOIN first_app AS a ON a.ID = p.applicant_id LEFT JOIN label AS l ON l.ID = a.ID
  WHERE p.approval_result IN ('Approved', 'Rejected')
),
v AS (
  SELECT model_id, approved, safe, 'gender' AS attribute, CODE_GENDER AS level FROM d
  UNION ALL SELECT model_id, approved, safe, 'age_band', CAST(CAST(10 * floor(floor(-DAYS_BIRTH / 365) / 10) AS INTEGER) AS VARCHAR) FROM d
  UNION ALL SELECT model_id, approved, safe, 'family_status', NAME_FAMILY_STATUS FROM d
),
r AS (
  SELECT model_id, attribute, level, count(*) AS decisions, count(*) FILTER (approved) / count(*) AS approval_rate,
         count(*) FILTER (safe) AS safe_decisions, count(*) FILTER (safe AND NOT approved) AS wrong FROM v GROUP BY ALL
)
SELECT model_id, attribute, level, decisions, approval_rate,
       approval_rate / nullif(max(approval_rate) OVER (PARTITION BY model_id, attribute), 0) AS impact_ratio,
       safe_decisions, wrong / nullif(safe_decisions, 0) AS false_rejection_rate FROM r

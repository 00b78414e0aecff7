-- Groups of applicants that share accounts or emails, reached link by link from each applicant.
WITH RECURSIVE keys AS (
  SELECT DISTINCT applicant_id AS a, 'account ' || user_id AS k FROM applicant_details WHERE user_id IS NOT NULL AND applicant_id IS NOT NULL
  UNION
  SELECT d.applicant_id, 'email ' || lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g'))
  FROM applicant_details AS d JOIN app_users AS u ON u.user_id = d.user_id WHERE u.email IS NOT NULL AND d.applicant_id IS NOT NULL
),
links AS (SELECT DISTINCT x.a, y.a AS b FROM keys AS x JOIN keys AS y ON x.k = y.k AND x.a <> y.a),
reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached AS r JOIN links AS l ON l.a = r.b
),
risky AS (SELECT DISTINCT ID FROM credit_record WHERE STATUS IN ('2', '3', '4', '5'))
SELECT a AS applicant_id, least(a, min(b)) AS group_id, count(DISTINCT b) FILTER (b <> a) + 1 AS group_size,
       count(DISTINCT b) FILTER (b <> a AND b IN (SELECT ID FROM risky)) AS risky_others
FROM reached GROUP BY a

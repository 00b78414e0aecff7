-- Emails that differ only by case or surrounding white space.
WITH u AS (SELECT user_id, email, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm
           FROM app_users WHERE email IS NOT NULL)
SELECT email_norm, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users, list(DISTINCT user_id ORDER BY user_id) AS user_ids,
       CAST(count(DISTINCT email) AS BIGINT) AS n_spellings
FROM u GROUP BY email_norm HAVING count(DISTINCT user_id) >= 2

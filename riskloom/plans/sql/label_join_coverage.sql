-- Distinct IDs per side and how many the inner join keeps.
WITH a AS (SELECT DISTINCT ID FROM application_record WHERE ID IS NOT NULL),
h AS (SELECT DISTINCT ID FROM credit_record WHERE ID IS NOT NULL),
m AS (SELECT count(*) AS n FROM a JOIN h USING (ID))
SELECT CAST((SELECT count(*) FROM a) AS BIGINT) AS n_applicants, CAST((SELECT count(*) FROM h) AS BIGINT) AS n_history_ids,
       CAST(m.n AS BIGINT) AS n_matched, CAST((SELECT count(*) FROM a) - m.n AS BIGINT) AS n_without_history,
       CAST((SELECT count(*) FROM h) - m.n AS BIGINT) AS n_history_without_applicant
FROM m

-- Income quartiles and whiskers per education level and per gender.
WITH g AS (
  SELECT 'NAME_EDUCATION_TYPE' AS by_column, CAST(NAME_EDUCATION_TYPE AS VARCHAR) AS group_value, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS v
  FROM application_record WHERE NAME_EDUCATION_TYPE IS NOT NULL AND AMT_INCOME_TOTAL IS NOT NULL
  UNION ALL SELECT 'CODE_GENDER' AS by_column, CAST(CODE_GENDER AS VARCHAR) AS group_value, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS v
  FROM application_record WHERE CODE_GENDER IS NOT NULL AND AMT_INCOME_TOTAL IS NOT NULL
),
q AS (SELECT by_column, group_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM g GROUP BY ALL)
SELECT q.by_column, q.group_value, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outside
FROM g JOIN q USING (by_column, group_value) GROUP BY q.by_column, q.group_value, q1, median, q3

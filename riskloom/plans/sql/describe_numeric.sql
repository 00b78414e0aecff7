-- count, mean, sample std, min, interpolated quartiles and max per numeric column.
WITH prof AS (
  SELECT *, CAST(floor(-DAYS_BIRTH / 365) AS INTEGER) AS AGE_YEARS,
         CASE WHEN -DAYS_EMPLOYED / 365 >= 0 THEN -DAYS_EMPLOYED / 365 END AS EMPLOYED_YEARS
  FROM application_record
),
longf AS (
  SELECT 'CNT_CHILDREN' AS column_name, CAST(CNT_CHILDREN AS DOUBLE) AS v FROM prof
  UNION ALL SELECT 'AMT_INCOME_TOTAL' AS column_name, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS v FROM prof
  UNION ALL SELECT 'AGE_YEARS' AS column_name, CAST(AGE_YEARS AS DOUBLE) AS v FROM prof
  UNION ALL SELECT 'EMPLOYED_YEARS' AS column_name, CAST(EMPLOYED_YEARS AS DOUBLE) AS v FROM prof
  UNION ALL SELECT 'CNT_FAM_MEMBERS' AS column_name, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS v FROM prof
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM longf WHERE v IS NOT NULL GROUP BY column_name

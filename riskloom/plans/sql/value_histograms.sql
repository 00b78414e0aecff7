-- Equal-width histograms (brute force: each bin counts the values between its edges).
WITH prof AS (
  SELECT *, CAST(floor(-DAYS_BIRTH / 365) AS INTEGER) AS AGE_YEARS,
         CASE WHEN -DAYS_EMPLOYED / 365 >= 0 THEN -DAYS_EMPLOYED / 365 END AS EMPLOYED_YEARS
  FROM application_record
),
v_AMT_INCOME_TOTAL AS (SELECT CAST(AMT_INCOME_TOTAL AS DOUBLE) AS x FROM prof WHERE AMT_INCOME_TOTAL IS NOT NULL),
v_AGE_YEARS AS (SELECT CAST(AGE_YEARS AS DOUBLE) AS x FROM prof WHERE AGE_YEARS IS NOT NULL),
h_AMT_INCOME_TOTAL AS (
  SELECT 'AMT_INCOME_TOTAL' AS column_name, b.bin, b.lo_e AS lo, b.hi_e AS hi, CAST(count(p.x) AS BIGINT) AS n
  FROM (SELECT CAST(i AS INTEGER) AS bin, s.lo + i * s.w AS lo_e, s.lo + (i + 1) * s.w AS hi_e
        FROM range(50) t(i), (SELECT lo, hi, (hi - lo) / 50 AS w FROM (
              SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                     CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
              FROM v_AMT_INCOME_TOTAL) WHERE lo IS NOT NULL) s) b
  LEFT JOIN v_AMT_INCOME_TOTAL p ON p.x >= b.lo_e AND (p.x < b.hi_e OR b.bin = 49)
  GROUP BY ALL
),
h_AGE_YEARS AS (
  SELECT 'AGE_YEARS' AS column_name, b.bin, b.lo_e AS lo, b.hi_e AS hi, CAST(count(p.x) AS BIGINT) AS n
  FROM (SELECT CAST(i AS INTEGER) AS bin, s.lo + i * s.w AS lo_e, s.lo + (i + 1) * s.w AS hi_e
        FROM range(40) t(i), (SELECT lo, hi, (hi - lo) / 40 AS w FROM (
              SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                     CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
              FROM v_AGE_YEARS) WHERE lo IS NOT NULL) s) b
  LEFT JOIN v_AGE_YEARS p ON p.x >= b.lo_e AND (p.x < b.hi_e OR b.bin = 39)
  GROUP BY ALL
)
SELECT * FROM h_AMT_INCOME_TOTAL UNION ALL SELECT * FROM h_AGE_YEARS

-- Pearson r of every ordered pair over pairwise-complete rows.
WITH prof AS (
  SELECT *, CAST(floor(-DAYS_BIRTH / 365) AS INTEGER) AS AGE_YEARS,
         CASE WHEN -DAYS_EMPLOYED / 365 >= 0 THEN -DAYS_EMPLOYED / 365 END AS EMPLOYED_YEARS
  FROM application_record
)
SELECT 'CNT_CHILDREN' AS x, 'CNT_CHILDREN' AS y, CASE WHEN regr_sxx(CNT_CHILDREN, CNT_CHILDREN) > 0 THEN 1.0 END AS r FROM prof
UNION ALL SELECT 'CNT_CHILDREN' AS x, 'AMT_INCOME_TOTAL' AS y, CASE WHEN regr_sxx(AMT_INCOME_TOTAL, CNT_CHILDREN) > 0 AND regr_syy(AMT_INCOME_TOTAL, CNT_CHILDREN) > 0 THEN regr_sxy(AMT_INCOME_TOTAL, CNT_CHILDREN) / sqrt(regr_sxx(AMT_INCOME_TOTAL, CNT_CHILDREN) * regr_syy(AMT_INCOME_TOTAL, CNT_CHILDREN)) END AS r FROM prof
UNION ALL SELECT 'CNT_CHILDREN' AS x, 'AGE_YEARS' AS y, CASE WHEN regr_sxx(AGE_YEARS, CNT_CHILDREN) > 0 AND regr_syy(AGE_YEARS, CNT_CHILDREN) > 0 THEN regr_sxy(AGE_YEARS, CNT_CHILDREN) / sqrt(regr_sxx(AGE_YEARS, CNT_CHILDREN) * regr_syy(AGE_YEARS, CNT_CHILDREN)) END AS r FROM prof
UNION ALL SELECT 'CNT_CHILDREN' AS x, 'EMPLOYED_YEARS' AS y, CASE WHEN regr_sxx(EMPLOYED_YEARS, CNT_CHILDREN) > 0 AND regr_syy(EMPLOYED_YEARS, CNT_CHILDREN) > 0 THEN regr_sxy(EMPLOYED_YEARS, CNT_CHILDREN) / sqrt(regr_sxx(EMPLOYED_YEARS, CNT_CHILDREN) * regr_syy(EMPLOYED_YEARS, CNT_CHILDREN)) END AS r FROM prof
UNION ALL SELECT 'CNT_CHILDREN' AS x, 'CNT_FAM_MEMBERS' AS y, CASE WHEN regr_sxx(CNT_FAM_MEMBERS, CNT_CHILDREN) > 0 AND regr_syy(CNT_FAM_MEMBERS, CNT_CHILDREN) > 0 THEN regr_sxy(CNT_FAM_MEMBERS, CNT_CHILDREN) / sqrt(regr_sxx(CNT_FAM_MEMBERS, CNT_CHILDREN) * regr_syy(CNT_FAM_MEMBERS, CNT_CHILDREN)) END AS r FROM prof
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS x, 'CNT_CHILDREN' AS y, CASE WHEN regr_sxx(CNT_CHILDREN, AMT_INCOME_TOTAL) > 0 AND regr_syy(CNT_CHILDREN, AMT_INCOME_TOTAL) > 0 THEN regr_sxy(CNT_CHILDREN, AMT_INCOME_TOTAL) / sqrt(regr_sxx(CNT_CHILDREN, AMT_INCOME_TOTAL) * regr_syy(CNT_CHILDREN, AMT_INCOME_TOTAL)) END AS r FROM prof
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS x, 'AMT_INCOME_TOTAL' AS y, CASE WHEN regr_sxx(AMT_INCOME_TOTAL, AMT_INCOME_TOTAL) > 0 THEN 1.0 END AS r FROM prof
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS x, 'AGE_YEARS' AS y, CASE WHEN regr_sxx(AGE_YEARS, AMT_INCOME_TOTAL) > 0 AND regr_syy(AGE_YEARS, AMT_INCOME_TOTAL) > 0 THEN regr_sxy(AGE_YEARS, AMT_INCOME_TOTAL) / sqrt(regr_sxx(AGE_YEARS, AMT_INCOME_TOTAL) * regr_syy(AGE_YEARS, AMT_INCOME_TOTAL)) END AS r FROM prof
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS x, 'EMPLOYED_YEARS' AS y, CASE WHEN regr_sxx(EMPLOYED_YEARS, AMT_INCOME_TOTAL) > 0 AND regr_syy(EMPLOYED_YEARS, AMT_INCOME_TOTAL) > 0 THEN regr_sxy(EMPLOYED_YEARS, AMT_INCOME_TOTAL) / sqrt(regr_sxx(EMPLOYED_YEARS, AMT_INCOME_TOTAL) * regr_syy(EMPLOYED_YEARS, AMT_INCOME_TOTAL)) END AS r FROM prof
UNION ALL SELECT 'AMT_INCOME_TOTAL' AS x, 'CNT_FAM_MEMBERS' AS y, CASE WHEN regr_sxx(CNT_FAM_MEMBERS, AMT_INCOME_TOTAL) > 0 AND regr_syy(CNT_FAM_MEMBERS, AMT_INCOME_TOTAL) > 0 THEN regr_sxy(CNT_FAM_MEMBERS, AMT_INCOME_TOTAL) / sqrt(regr_sxx(CNT_FAM_MEMBERS, AMT_INCOME_TOTAL) * regr_syy(CNT_FAM_MEMBERS, AMT_INCOME_TOTAL)) END AS r FROM prof
UNION ALL SELECT 'AGE_YEARS' AS x, 'CNT_CHILDREN' AS y, CASE WHEN regr_sxx(CNT_CHILDREN, AGE_YEARS) > 0 AND regr_syy(CNT_CHILDREN, AGE_YEARS) > 0 THEN regr_sxy(CNT_CHILDREN, AGE_YEARS) / sqrt(regr_sxx(CNT_CHILDREN, AGE_YEARS) * regr_syy(CNT_CHILDREN, AGE_YEARS)) END AS r FROM prof
UNION ALL SELECT 'AGE_YEARS' AS x, 'AMT_INCOME_TOTAL' AS y, CASE WHEN regr_sxx(AMT_INCOME_TOTAL, AGE_YEARS) > 0 AND regr_syy(AMT_INCOME_TOTAL, AGE_YEARS) > 0 THEN regr_sxy(AMT_INCOME_TOTAL, AGE_YEARS) / sqrt(regr_sxx(AMT_INCOME_TOTAL, AGE_YEARS) * regr_syy(AMT_INCOME_TOTAL, AGE_YEARS)) END AS r FROM prof
UNION ALL SELECT 'AGE_YEARS' AS x, 'AGE_YEARS' AS y, CASE WHEN regr_sxx(AGE_YEARS, AGE_YEARS) > 0 THEN 1.0 END AS r FROM prof
UNION ALL SELECT 'AGE_YEARS' AS x, 'EMPLOYED_YEARS' AS y, CASE WHEN regr_sxx(EMPLOYED_YEARS, AGE_YEARS) > 0 AND regr_syy(EMPLOYED_YEARS, AGE_YEARS) > 0 THEN regr_sxy(EMPLOYED_YEARS, AGE_YEARS) / sqrt(regr_sxx(EMPLOYED_YEARS, AGE_YEARS) * regr_syy(EMPLOYED_YEARS, AGE_YEARS)) END AS r FROM prof
UNION ALL SELECT 'AGE_YEARS' AS x, 'CNT_FAM_MEMBERS' AS y, CASE WHEN regr_sxx(CNT_FAM_MEMBERS, AGE_YEARS) > 0 AND regr_syy(CNT_FAM_MEMBERS, AGE_YEARS) > 0 THEN regr_sxy(CNT_FAM_MEMBERS, AGE_YEARS) / sqrt(regr_sxx(CNT_FAM_MEMBERS, AGE_YEARS) * regr_syy(CNT_FAM_MEMBERS, AGE_YEARS)) END AS r FROM prof
UNION ALL SELECT 'EMPLOYED_YEARS' AS x, 'CNT_CHILDREN' AS y, CASE WHEN regr_sxx(CNT_CHILDREN, EMPLOYED_YEARS) > 0 AND regr_syy(CNT_CHILDREN, EMPLOYED_YEARS) > 0 THEN regr_sxy(CNT_CHILDREN, EMPLOYED_YEARS) / sqrt(regr_sxx(CNT_CHILDREN, EMPLOYED_YEARS) * regr_syy(CNT_CHILDREN, EMPLOYED_YEARS)) END AS r FROM prof
UNION ALL SELECT 'EMPLOYED_YEARS' AS x, 'AMT_INCOME_TOTAL' AS y, CASE WHEN regr_sxx(AMT_INCOME_TOTAL, EMPLOYED_YEARS) > 0 AND regr_syy(AMT_INCOME_TOTAL, EMPLOYED_YEARS) > 0 THEN regr_sxy(AMT_INCOME_TOTAL, EMPLOYED_YEARS) / sqrt(regr_sxx(AMT_INCOME_TOTAL, EMPLOYED_YEARS) * regr_syy(AMT_INCOME_TOTAL, EMPLOYED_YEARS)) END AS r FROM prof
UNION ALL SELECT 'EMPLOYED_YEARS' AS x, 'AGE_YEARS' AS y, CASE WHEN regr_sxx(AGE_YEARS, EMPLOYED_YEARS) > 0 AND regr_syy(AGE_YEARS, EMPLOYED_YEARS) > 0 THEN regr_sxy(AGE_YEARS, EMPLOYED_YEARS) / sqrt(regr_sxx(AGE_YEARS, EMPLOYED_YEARS) * regr_syy(AGE_YEARS, EMPLOYED_YEARS)) END AS r FROM prof
UNION ALL SELECT 'EMPLOYED_YEARS' AS x, 'EMPLOYED_YEARS' AS y, CASE WHEN regr_sxx(EMPLOYED_YEARS, EMPLOYED_YEARS) > 0 THEN 1.0 END AS r FROM prof
UNION ALL SELECT 'EMPLOYED_YEARS' AS x, 'CNT_FAM_MEMBERS' AS y, CASE WHEN regr_sxx(CNT_FAM_MEMBERS, EMPLOYED_YEARS) > 0 AND regr_syy(CNT_FAM_MEMBERS, EMPLOYED_YEARS) > 0 THEN regr_sxy(CNT_FAM_MEMBERS, EMPLOYED_YEARS) / sqrt(regr_sxx(CNT_FAM_MEMBERS, EMPLOYED_YEARS) * regr_syy(CNT_FAM_MEMBERS, EMPLOYED_YEARS)) END AS r FROM prof
UNION ALL SELECT 'CNT_FAM_MEMBERS' AS x, 'CNT_CHILDREN' AS y, CASE WHEN regr_sxx(CNT_CHILDREN, CNT_FAM_MEMBERS) > 0 AND regr_syy(CNT_CHILDREN, CNT_FAM_MEMBERS) > 0 THEN regr_sxy(CNT_CHILDREN, CNT_FAM_MEMBERS) / sqrt(regr_sxx(CNT_CHILDREN, CNT_FAM_MEMBERS) * regr_syy(CNT_CHILDREN, CNT_FAM_MEMBERS)) END AS r FROM prof
UNION ALL SELECT 'CNT_FAM_MEMBERS' AS x, 'AMT_INCOME_TOTAL' AS y, CASE WHEN regr_sxx(AMT_INCOME_TOTAL, CNT_FAM_MEMBERS) > 0 AND regr_syy(AMT_INCOME_TOTAL, CNT_FAM_MEMBERS) > 0 THEN regr_sxy(AMT_INCOME_TOTAL, CNT_FAM_MEMBERS) / sqrt(regr_sxx(AMT_INCOME_TOTAL, CNT_FAM_MEMBERS) * regr_syy(AMT_INCOME_TOTAL, CNT_FAM_MEMBERS)) END AS r FROM prof
UNION ALL SELECT 'CNT_FAM_MEMBERS' AS x, 'AGE_YEARS' AS y, CASE WHEN regr_sxx(AGE_YEARS, CNT_FAM_MEMBERS) > 0 AND regr_syy(AGE_YEARS, CNT_FAM_MEMBERS) > 0 THEN regr_sxy(AGE_YEARS, CNT_FAM_MEMBERS) / sqrt(regr_sxx(AGE_YEARS, CNT_FAM_MEMBERS) * regr_syy(AGE_YEARS, CNT_FAM_MEMBERS)) END AS r FROM prof
UNION ALL SELECT 'CNT_FAM_MEMBERS' AS x, 'EMPLOYED_YEARS' AS y, CASE WHEN regr_sxx(EMPLOYED_YEARS, CNT_FAM_MEMBERS) > 0 AND regr_syy(EMPLOYED_YEARS, CNT_FAM_MEMBERS) > 0 THEN regr_sxy(EMPLOYED_YEARS, CNT_FAM_MEMBERS) / sqrt(regr_sxx(EMPLOYED_YEARS, CNT_FAM_MEMBERS) * regr_syy(EMPLOYED_YEARS, CNT_FAM_MEMBERS)) END AS r FROM prof
UNION ALL SELECT 'CNT_FAM_MEMBERS' AS x, 'CNT_FAM_MEMBERS' AS y, CASE WHEN regr_sxx(CNT_FAM_MEMBERS, CNT_FAM_MEMBERS) > 0 THEN 1.0 END AS r FROM prof

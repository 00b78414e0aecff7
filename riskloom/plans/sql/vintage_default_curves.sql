-- Cumulative share of overdue accounts per opening month and age.
WITH i AS (
  SELECT ID, min(MONTHS_BALANCE) AS opened, min(MONTHS_BALANCE) FILTER (STATUS IN ('2', '3', '4', '5')) AS first_default
  FROM credit_record GROUP BY ID
),
ages AS (SELECT DISTINCT opened, MONTHS_BALANCE - opened AS age FROM credit_record JOIN i USING (ID))
SELECT CAST(a.opened AS INTEGER) AS opening_month, CAST(a.age AS BIGINT) AS months_on_book, count(*) AS accounts,
       count(*) FILTER (i.first_default - i.opened <= a.age) AS defaulted,
       count(*) FILTER (i.first_default - i.opened <= a.age) / count(*) AS default_rate
FROM ages AS a JOIN i ON i.opened = a.opened GROUP BY ALL

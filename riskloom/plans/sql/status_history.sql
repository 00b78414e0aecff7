-- Each history ID's statuses in file order (nulls kept).
SELECT ID, list(STATUS ORDER BY rn) AS statuses, CAST(count(*) AS BIGINT) AS n_months
FROM (SELECT *, row_number() OVER () AS rn FROM credit_record) GROUP BY ID

-- The ten IDs with the most history rows and their share of all rows.
WITH c AS (SELECT ID, CAST(count(*) AS BIGINT) AS n_rows FROM credit_record GROUP BY ID)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, ID) AS INTEGER) AS rank, ID, n_rows,
       n_rows / (SELECT count(*) FROM credit_record) AS share
FROM c QUALIFY rank <= 10

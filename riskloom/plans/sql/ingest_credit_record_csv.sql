-- The repayment rows with their file position.
SELECT ID, MONTHS_BALANCE, STATUS, CAST(row_number() OVER () - 1 AS BIGINT) AS row_order FROM credit_record

-- The raw rows of both clearing logs.
SELECT 'EBRA' AS source, * FROM ebra_raw UNION ALL SELECT 'EBRV', * FROM ebrv_raw

SELECT *, IF(destination_bank = '0051', 'incoming', 'outgoing') AS direction
FROM {{clearing_rows}}
WHERE destination_bank IS NOT NULL

-- The five staging tables as one relation.
SELECT 'EBRA' AS source, * FROM ebra_raw
UNION ALL BY NAME SELECT 'EBRV' AS source, * FROM ebrv_raw
UNION ALL BY NAME SELECT 'SCTEF' AS source, * FROM sctef_raw
UNION ALL BY NAME SELECT 'RDAP 1172' AS source, * FROM rdap_1172_raw
UNION ALL BY NAME SELECT 'RDAP 1178' AS source, * FROM rdap_1178_raw

SELECT table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM {{given_transactions}} GROUP BY ALL
UNION ALL SELECT 'reconciliation_detail', count(*), 0 FROM {{recon_all_flows}}
UNION ALL SELECT 'reconciliation_summary', count(*), 0 FROM {{recon_summary}}

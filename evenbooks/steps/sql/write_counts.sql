SELECT (SELECT count(*) FROM {{recon_all_flows}}) AS inserted_detail, count(*) AS inserted_summary
FROM {{recon_summary}}

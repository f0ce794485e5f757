SELECT reconciliation FROM {{recon_all_flows}} UNION SELECT reconciliation FROM {{recon_summary}} ORDER BY 1

SELECT * FROM {{recon_all_flows}} WHERE reconciliation = 'INCOMING EFT'

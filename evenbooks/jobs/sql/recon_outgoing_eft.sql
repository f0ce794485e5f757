SELECT * FROM {{recon_all_flows}} WHERE reconciliation = 'OUTGOING EFT'

SELECT * FROM {{recon_all_flows}} WHERE reconciliation = 'INTERNAL PAYMENTS'

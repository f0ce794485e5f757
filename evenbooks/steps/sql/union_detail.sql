SELECT * FROM {{recon_all_flows}}

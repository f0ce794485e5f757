SELECT * FROM {{recon_all_flows}} WHERE status LIKE '% NOT MATCHED %'

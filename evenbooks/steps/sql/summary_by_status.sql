SELECT * FROM {{recon_summary}} WHERE status LIKE '% MATCHED %'

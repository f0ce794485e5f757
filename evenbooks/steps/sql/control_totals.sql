SELECT * FROM {{recon_summary}} WHERE status NOT LIKE '% MATCHED %'

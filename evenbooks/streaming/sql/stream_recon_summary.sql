SELECT * FROM {{recon_summary}}

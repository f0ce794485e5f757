SELECT source, destination_account, substr(destination_account, 10, 9) AS bin FROM {{clearing_rows}}

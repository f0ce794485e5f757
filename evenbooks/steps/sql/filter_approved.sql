SELECT * FROM {{clearing_rows}} WHERE response_code = '000' AND message_type = IF(source = 'EBRA', '0210', '0430')

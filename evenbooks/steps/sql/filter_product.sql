SELECT * FROM {{clearing_rows}} WHERE reference IN ('TEF ENT', 'PAGO')

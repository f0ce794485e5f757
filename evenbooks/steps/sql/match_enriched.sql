SELECT ours.* REPLACE (counterpart_rut AS origin_rut)
FROM {{match_one_to_one}} AS ours JOIN {{matched_pairs}} USING (reconciliation, reconciliation_date, id, amount, rn)
WHERE reconciliation = 'INTERNAL PAYMENTS'

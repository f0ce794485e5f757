SELECT source, raw.origin_rut AS raw_origin_rut, raw.destination_rut AS raw_destination_rut, origin_rut, destination_rut
FROM {{given_transactions}}
WHERE source LIKE 'EBR%'

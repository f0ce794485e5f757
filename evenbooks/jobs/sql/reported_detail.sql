-- The detail of the relation "classified" as it reads back from a report, where '' and null are alike.
SELECT * REPLACE (
    nullif(id, '') AS id,
    nullif(origin_account, '') AS origin_account,
    nullif(destination_account, '') AS destination_account,
    nullif(origin_rut, '') AS origin_rut,
    nullif(destination_rut, '') AS destination_rut,
    nullif(transaction_date, '') AS transaction_date,
    nullif(transaction_time, '') AS transaction_time
)
FROM {{detail_of_classified}}

-- Every row of the relation "staged" as a standard transaction, with the row itself as "raw".
WITH sliced AS (
    SELECT staged AS raw, source, reconciliation_date, response_code,
        coalesce(trace_id, rrn, sequence_no) AS trace,
        coalesce(amount, txn_amt) AS amount_text,
        destination_account[10:18] AS bin,
        ltrim(coalesce(origin_account, from_acc), '0') AS origin_account,
        ltrim(destination_account, '0') AS destination_account,
        [
            IF(regexp_full_match(tax_id, ' *'), NULL, regexp_replace(ltrim(tax_id, '0'), '(?s)^(.+)(.)$', '\1-\2'))
            FOR tax_id IN [coalesce(origin_rut, rut), destination_rut]
        ] AS tax_ids,
        coalesce(txn_timestamp[1:8], purge_date[7:10] || purge_date[4:5] || purge_date[1:2], transaction_date)
            AS transaction_date,
        coalesce(txn_timestamp[9:12], purge_date[12:13] || purge_date[15:16] || purge_date[18:19], transaction_time)
            AS transaction_time
    FROM staged
)
SELECT * EXCLUDE tax_ids,
    lower(replace(source, ' ', '_')) || '_raw' AS table_name,
    ltrim(trace, '0') AS id,
    ltrim(trace[5:12], '0') AS short_id,
    TRY_CAST(regexp_extract(amount_text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS amount,
    tax_ids[1] AS origin_rut,
    tax_ids[2] AS destination_rut,
    CASE WHEN regexp_full_match(transaction_date || ' ' || transaction_time, '\d{8} \d{4}(\d\d)?')
        AND transaction_date NOT LIKE '0000%'
        THEN try_strptime(transaction_date || ' ' || rpad(transaction_time, 6, '0'), '%Y%m%d %H%M%S')
    END AS event_time
FROM sliced

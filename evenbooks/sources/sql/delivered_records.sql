-- Every line of every feed delivery with its staging fields, and the fault that forbids loading it.
WITH lines AS (
    SELECT *,
        source LIKE 'EBR%' AS clearing,
        source LIKE 'RDAP%' AS bank,
        IF(source = 'SCTEF', regexp_extract_all(';' || line, ';("(?:[^"]|"")*"[^;]*|[^;]*)', 1), NULL) AS cells,
        [IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN cells] AS unquoted
    FROM {{nonblank_feed_lines}} JOIN {{feed_deliveries}} USING (delivery_id)
), cut AS (
    SELECT line_id,
        IF(clearing, line[1:12], NULL) AS trace_id,
        CASE WHEN clearing THEN line[13:24] WHEN bank THEN line[47:61] END AS amount,
        IF(clearing, line[25:36], NULL) AS txn_timestamp,
        CASE WHEN clearing THEN line[37:39] WHEN bank THEN line[70:72] END AS response_code,
        IF(clearing, line[40:59], NULL) AS origin_account,
        IF(clearing, line[60:79], NULL) AS destination_account,
        IF(clearing, line[80:96], NULL) AS reference,
        IF(clearing, line[97:100], NULL) AS origin_bank,
        IF(clearing, line[101:104], NULL) AS destination_bank,
        IF(clearing, line[105:116], NULL) AS origin_rut,
        IF(clearing, line[117:128], NULL) AS destination_rut,
        IF(clearing, line[129:146], NULL) AS origin_name,
        IF(clearing, line[147:150], NULL) AS message_type,
        IF(clearing, line[151:158], NULL) AS reference_2,
        IF(bank, line[1:4], NULL) AS merchant_code,
        IF(bank, line[5:12], NULL) AS transaction_date,
        IF(bank, line[13:18], NULL) AS transaction_time,
        IF(bank, line[19:26], NULL) AS sequence_no,
        IF(bank, line[27:46], NULL) AS rut,
        IF(bank, line[62:69], NULL) AS accounting_date
    FROM lines
), bound AS (
    SELECT line_id,
        unquoted[list_position(header, 'rrn')] AS rrn,
        unquoted[list_position(header, 'txn_amt')] AS txn_amt,
        unquoted[list_position(header, 'proc_code')] AS proc_code,
        unquoted[list_position(header, 'from_acc')] AS from_acc,
        unquoted[list_position(header, 'purge_date')] AS purge_date,
        unquoted[list_position(header, 'transdtime')] AS transdtime
    FROM lines
), fields AS (
    SELECT line_id,
        CASE WHEN COLUMNS(* EXCLUDE line_id) NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
            '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN COLUMNS(* EXCLUDE line_id) END
    FROM (SELECT line_id, trim(COLUMNS(* EXCLUDE line_id), ' ' || chr(9)) FROM cut) JOIN bound USING (line_id)
)
SELECT fields.*, source, reconciliation_date, delivery_id, file_name, is_first, is_current, date_complete, line,
    CASE
        WHEN bad_header THEN 'bad_header'
        WHEN len(cells) > len(header) THEN 'bad_record'
        WHEN len([cell FOR cell IN cells IF regexp_full_match(cell, '"([^"]|"")*')]) > 0 THEN 'bad_record'
    END AS fault
FROM lines JOIN fields USING (line_id)

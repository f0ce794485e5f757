-- The records of the archived detail reports that consolidation reads, bound by each file's header.
WITH inputs AS (
    SELECT *, string_split(regexp_replace(header_line, '^\x{FEFF}|\r$', '', 'g'), ',') AS header
    FROM report_files
    WHERE header_line <> ''
        AND file_name NOT LIKE '%/%'
        AND file_name ILIKE '%DETAIL%.csv'
        AND NOT regexp_full_match(upper(file_name), 'DETAIL_ALL.*|DETAIL_\d{4}-\d\d\.CSV')
), records AS (
    SELECT file_name, header, [
        nullif(IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(',' || regexp_replace(line_text, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS cells
    FROM report_lines JOIN inputs USING (report_id)
    WHERE NOT regexp_full_match(line_text, '[ \t]*\r?')
)
SELECT file_name,
    cells[list_position(header, 'id')] AS id,
    cells[list_position(header, 'amount')] AS amount,
    cells[list_position(header, 'origin_account')] AS origin_account,
    cells[list_position(header, 'destination_account')] AS destination_account,
    cells[list_position(header, 'origin_rut')] AS origin_rut,
    cells[list_position(header, 'destination_rut')] AS destination_rut,
    cells[list_position(header, 'transaction_date')] AS transaction_date,
    cells[list_position(header, 'transaction_time')] AS transaction_time,
    cells[list_position(header, 'reconciliation_date')] AS reconciliation_date,
    cells[list_position(header, 'status')] AS status,
    cells[list_position(header, 'reconciliation')] AS reconciliation
FROM records

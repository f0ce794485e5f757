-- Every delivery of a feed file, with what its name and header say.
WITH named AS (
    SELECT *,
        regexp_extract(file_name, '^(.*)_', 1) AS feed,
        TRY_CAST(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS reconciliation_date,
        [
            CASE name WHEN 'TXN AMT' THEN 'txn_amt' WHEN 'PURGE DATE' THEN 'purge_date' ELSE lower(name) END
            FOR name IN string_split(regexp_replace(header_line, '^\x{FEFF}|\r$', '', 'g'), ';')
        ] AS header
    FROM feed_files
    WHERE regexp_full_match(file_name, '(EBR[AV]_C[12]|RDAP117[28])_[\d-]{10}\.txt|SCTEF_[\d-]{10}\.csv')
)
SELECT *,
    regexp_replace(split_part(feed, '_', 1), 'RDAP', 'RDAP ') AS source,
    feed = 'SCTEF' AND len(header) <> len(
        list_intersect(header, ['rrn', 'txn_amt', 'proc_code', 'from_acc', 'purge_date', 'transdtime'])
    ) AS bad_header,
    row_number() OVER (PARTITION BY file_name ORDER BY received_at, delivery_id) = 1 AS is_first,
    row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, delivery_id DESC) = 1 AS is_current,
    count(DISTINCT feed) OVER (PARTITION BY reconciliation_date) = 7 AS date_complete
FROM named
WHERE reconciliation_date IS NOT NULL

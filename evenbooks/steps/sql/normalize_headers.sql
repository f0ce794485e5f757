WITH names AS (
    SELECT delivery_id, unnest(header) AS column_name,
        unnest(string_split(regexp_replace(header_line, '^\x{FEFF}|\r$', '', 'g'), ';')) AS spelling
    FROM {{feed_deliveries}}
    WHERE feed = 'SCTEF'
), sizes AS (SELECT delivery_id, count(*) AS size FROM {{nonblank_feed_lines}} GROUP BY ALL)
SELECT spelling, column_name, count(*) AS deliveries, coalesce(sum(size), 0)::BIGINT AS records
FROM names LEFT JOIN sizes USING (delivery_id)
GROUP BY ALL

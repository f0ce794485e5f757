WITH ids AS (
    SELECT DISTINCT reconciliation, reconciliation_date, amount, side, id FROM {{given_breaks}} WHERE id <> ''
), compared AS (
    SELECT reconciliation, reconciliation_date, amount, p.id AS primary_id, c.id AS counterpart_id,
        [place FOR place IN range(1, length(p.id) + 1) IF p.id[place] <> c.id[place]] AS differences,
        CASE
            WHEN p.id IN [c.id[:place] || c.id[place + 2:] FOR place IN range(length(c.id))] THEN 'insertion'
            WHEN c.id IN [p.id[:place] || p.id[place + 2:] FOR place IN range(length(p.id))] THEN 'deletion'
            WHEN length(p.id) <> length(c.id) THEN NULL
            WHEN len(differences) = 1 THEN 'substitution'
            WHEN differences = [differences[1], differences[1] + 1]
                AND p.id[differences[1]] = c.id[differences[2]] AND p.id[differences[2]] = c.id[differences[1]]
                THEN 'swap'
        END AS edit_kind
    FROM ids AS p JOIN ids AS c USING (reconciliation, reconciliation_date, amount)
    WHERE p.side = 'primary' AND c.side = 'counterpart'
)
SELECT * EXCLUDE differences,
    count(*) OVER (PARTITION BY reconciliation, reconciliation_date, amount, primary_id) = 1
        AND count(*) OVER (PARTITION BY reconciliation, reconciliation_date, amount, counterpart_id) = 1 AS unambiguous
FROM compared
WHERE edit_kind IS NOT NULL

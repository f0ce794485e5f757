WITH breaks AS (
    FROM {{given_breaks}}
    WHERE reconciliation LIKE '%EFT' AND origin_account <> '' AND amount > 0 AND event_time IS NOT NULL
)
SELECT reconciliation, reconciliation_date, posting.id, posting.amount, posting.rn, origin_account,
    count(*) OVER backwards AS members, sent.id AS first_id, first_value(sent.id) OVER backwards AS last_id
FROM breaks AS posting JOIN breaks AS sent USING (reconciliation, reconciliation_date, origin_account)
WHERE posting.side = 'counterpart' AND sent.side = 'primary' AND sent.event_time <= posting.event_time
WINDOW backwards AS (
    PARTITION BY reconciliation, reconciliation_date, posting.id, posting.amount, posting.rn
    ORDER BY sent.event_time DESC, sent.id DESC NULLS LAST, sent.amount DESC, sent.rn DESC
)
QUALIFY members >= 2 AND sum(sent.amount) OVER backwards = posting.amount

WITH daily AS (
    SELECT reconciliation_date, coalesce(other_bank, 'UNKNOWN') AS other_bank, count(*) AS total,
        coalesce(sum(amount) FILTER (reconciliation LIKE 'INCOMING%'), 0)::DECIMAL(38, 0) AS received,
        coalesce(sum(amount) FILTER (reconciliation = 'OUTGOING EFT'), 0)::DECIMAL(38, 0) AS sent,
        received - sent AS net_position,
        coalesce(sum(amount::HUGEINT * IF(reconciliation = 'OUTGOING EFT', -1, 1)) FILTER (outcome = 'break'), 0)
            ::DECIMAL(38, 0) AS unposted_net
    FROM {{given_rows}}
    WHERE source = 'EBRA' AND outcome <> 'reversed'
    GROUP BY 1, 2
)
SELECT *, sum(net_position) OVER (
    PARTITION BY other_bank, date_trunc('month', reconciliation_date) ORDER BY reconciliation_date
) AS month_to_date
FROM daily

SELECT *, postings - greatest(originals - reversals, 0) AS excess_postings,
    (amount::HUGEINT * excess_postings)::DECIMAL(38, 0) AS exposure
FROM {{given_key_counts}}
WHERE id <> '' AND originals > 0 AND reversals > 0 AND excess_postings > 0

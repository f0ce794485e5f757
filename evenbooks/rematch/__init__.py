"""Second-pass matching: relaxed rules for breaks that remain after the daily match on id and amount."""

"""Data quality checks on deliveries, staged rows, routing and match keys, for use before or after a run."""

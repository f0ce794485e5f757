"""Data sources and sinks: feed files, stored tables, reports and archives."""

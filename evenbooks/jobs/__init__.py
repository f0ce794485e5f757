"""Jobs that load feed files, reconcile them, store the results and write reports."""
